WITH split AS (
    SELECT file_name, line_no, line,
           regexp_replace(line, '\r$', '') AS without_cr,
           length(line) - length(replace(line, '"', '')) AS n_quotes,
           regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,"])*)', 1) AS fields
    FROM survey_lines
),
unwrapped AS (
    SELECT file_name, line_no, without_cr, n_quotes, len(fields) AS n_fields,
           list_transform(fields, lambda f:
               CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                    THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS u
    FROM split
),
waves AS (
    SELECT 'first' AS wave, country, salary, salary_type FROM survey_responses
    UNION ALL
    SELECT 'second', u[4], u[53], u[54]
    FROM unwrapped
    WHERE without_cr <> ''
      AND n_quotes % 2 = 0
      AND n_fields >= 54
      AND NOT (u[4] = 'Country' AND u[53] = 'Salary' AND u[54] = 'SalaryType')
),
cleaned AS (
    SELECT wave, replace(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country,
           replace(replace(regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', ''), ',', '') AS amount,
           regexp_replace(salary_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS period
    FROM waves
    WHERE salary IS NULL OR salary NOT IN ('NA', '0')
),
annual AS (
    SELECT wave, country,
           CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(amount AS DOUBLE) * CASE period WHEN 'Weekly' THEN 52 WHEN 'Monthly' THEN 12
                                                              WHEN 'Yearly' THEN 1 WHEN 'NA' THEN 1 END END AS v
    FROM cleaned
    WHERE country <> ''
),
compared AS (
    SELECT country, count(*) FILTER (wave = 'first') AS n_first, count(*) FILTER (wave = 'second') AS n_second,
           median(v) FILTER (wave = 'first') AS median_first, median(v) FILTER (wave = 'second') AS median_second
    FROM annual
    GROUP BY country
)
SELECT *, CASE WHEN median_first <> 0 THEN median_second / median_first - 1 END AS median_change
FROM compared
