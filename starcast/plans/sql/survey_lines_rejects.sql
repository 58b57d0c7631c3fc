WITH split AS (
    SELECT file_name, line_no, line,
           regexp_replace(line, '\r$', '') AS without_cr,
           length(line) - length(replace(line, '"', '')) AS n_quotes,
           len(regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,"])*)', 1)) AS n_fields
    FROM survey_lines
)
SELECT file_name, line_no,
       CASE WHEN without_cr = '' THEN 'empty'
            WHEN n_quotes % 2 = 1 THEN 'unbalanced_quote'
            ELSE 'short' END AS reason,
       line
FROM split
WHERE without_cr = '' OR n_quotes % 2 = 1 OR n_fields < 54
