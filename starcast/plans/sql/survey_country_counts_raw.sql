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
kept AS (
    SELECT replace(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country
    FROM parsed
    WHERE salary IS NULL OR salary NOT IN ('NA', '0')
),
per_country AS (
    SELECT country, count(*) AS n
    FROM kept
    WHERE country IS NOT NULL AND country <> ''
    GROUP BY country
)
SELECT true AS is_total, 'Total' AS country, CAST(coalesce(sum(n), 0) AS BIGINT) AS n FROM per_country
UNION ALL
SELECT false AS is_total, country, n FROM per_country
