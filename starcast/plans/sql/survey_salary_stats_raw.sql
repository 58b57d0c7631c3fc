WITH split AS (
    SELECT file_name, line_no,
           regexp_replace(line, '\r$', '') AS without_cr,
           length(line) - length(replace(line, '"', '')) AS n_quotes,
           regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,"])*)', 1) AS fields
    FROM survey_lines
),
unwrapped AS (
    SELECT without_cr, n_quotes, len(fields) AS n_fields,
           list_transform(fields, lambda f:
               CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                    THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS u
    FROM split
),
parsed AS (
    SELECT u[4] AS country, u[53] AS salary, u[54] AS salary_type
    FROM unwrapped
    WHERE without_cr <> ''
      AND n_quotes % 2 = 0
      AND n_fields >= 54
      AND NOT (u[4] = 'Country' AND u[53] = 'Salary' AND u[54] = 'SalaryType')
),
cleaned AS (
    SELECT salary,
           replace(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country,
           replace(replace(regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', ''), ',', '') AS amount_text,
           regexp_replace(salary_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS period_text
    FROM parsed
),
annual AS (
    SELECT country,
           CAST(amount_text AS DOUBLE) * CASE WHEN period_text = 'Weekly' THEN 52
                                              WHEN period_text = 'Monthly' THEN 12 ELSE 1 END AS v
    FROM cleaned
    WHERE (salary IS NULL OR salary NOT IN ('NA', '0'))
      AND country IS NOT NULL AND country <> ''
      AND regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND period_text IN ('Weekly', 'Monthly', 'Yearly', 'NA')
)
SELECT country,
       count(*) AS n,
       CASE WHEN min(v) IS NOT NULL THEN CAST(trunc(least(greatest(min(v), -2147483648), 2147483647)) AS INTEGER) END AS min_salary,
       CASE WHEN max(v) IS NOT NULL THEN CAST(trunc(least(greatest(max(v), -2147483648), 2147483647)) AS INTEGER) END AS max_salary,
       round_even(avg(v) * 100, 0) / 100 AS avg_salary
FROM annual
GROUP BY country
