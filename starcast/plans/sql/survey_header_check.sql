WITH expected AS (
    SELECT string_agg(column_name, ',' ORDER BY position) AS header FROM survey_questions
),
marked AS (
    SELECT file_name, line_no,
           regexp_replace(line, '\r$', '') = (SELECT header FROM expected) AS is_header
    FROM survey_lines
)
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (WHERE is_header) AS n_header_lines,
       coalesce(bool_or(is_header) FILTER (WHERE line_no = 1), false) AS header_first,
       (SELECT count(*) FROM survey_questions
        WHERE (position = 3 AND column_name = 'Country')
           OR (position = 52 AND column_name = 'Salary')
           OR (position = 53 AND column_name = 'SalaryType')) = 3 AS fields_ok
FROM marked
GROUP BY file_name
