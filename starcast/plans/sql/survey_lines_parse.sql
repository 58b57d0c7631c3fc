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
)
SELECT file_name, line_no, u[4] AS country, u[53] AS salary, u[54] AS salary_type
FROM unwrapped
WHERE without_cr <> ''
  AND n_quotes % 2 = 0
  AND n_fields >= 54
  AND NOT (u[4] = 'Country' AND u[53] = 'Salary' AND u[54] = 'SalaryType')
