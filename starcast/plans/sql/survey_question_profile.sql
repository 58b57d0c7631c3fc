WITH split AS (
    SELECT regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',((?:"[^"]*"|[^,"])*)', 1) AS fields
    FROM survey_lines
    WHERE regexp_replace(line, '\r$', '') <> '' AND (length(line) - length(replace(line, '"', ''))) % 2 = 0
),
unwrapped AS (
    SELECT row_number() OVER () AS line_id,
           list_transform(fields, lambda f:
               CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                    THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS u
    FROM split
    WHERE len(fields) >= 54
),
numbered AS (
    SELECT line_id, unnest(u) AS field, generate_subscripts(u, 1) - 1 AS position
    FROM unwrapped
    WHERE NOT (u[4] = 'Country' AND u[53] = 'Salary' AND u[54] = 'SalaryType')
),
answers AS (
    SELECT DISTINCT line_id, position, regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS answer
    FROM (SELECT line_id, position, unnest(string_split(field, ';')) AS entry FROM numbered)
),
kept AS (SELECT * FROM answers WHERE answer NOT IN ('', 'NA')),
totals AS (SELECT position, count(DISTINCT line_id) AS n_answered, count(DISTINCT answer) AS n_distinct FROM kept GROUP BY position),
counts AS (SELECT position, answer, count(*) AS n FROM kept GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY n DESC, answer) AS rank FROM counts),
best AS (SELECT position, list({'answer': answer, 'n': n} ORDER BY rank) AS top_answers FROM ranked WHERE rank <= 10 GROUP BY position)
SELECT column_name, position, question_text, coalesce(n_answered, 0) AS n_answered, coalesce(n_distinct, 0) AS n_distinct,
       coalesce(top_answers, []) AS top_answers
FROM survey_questions LEFT JOIN totals USING (position) LEFT JOIN best USING (position)
