WITH split AS (
    SELECT regexp_replace(line, '\r$', '') AS without_cr,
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
line_outcomes AS (
    SELECT CASE WHEN without_cr = '' THEN 'empty'
                WHEN n_quotes % 2 = 1 THEN 'unbalanced_quote'
                WHEN n_fields < 54 THEN 'short'
                WHEN u[4] = 'Country' AND u[53] = 'Salary' AND u[54] = 'SalaryType' THEN 'header'
                ELSE 'parsed' END AS outcome
    FROM unwrapped
),
resp AS (
    SELECT salary,
           replace(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country,
           regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary_trimmed,
           replace(replace(regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', ''), ',', '') AS amount_text,
           regexp_replace(salary_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS period_text
    FROM survey_responses
),
resp_outcomes AS (
    SELECT CASE WHEN salary IN ('NA', '0') THEN 'sentinel'
                WHEN country IS NULL OR country = '' THEN 'no_country'
                WHEN salary_trimmed IS NULL OR salary_trimmed = '' THEN 'null_salary'
                WHEN NOT regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number'
                WHEN period_text IS NULL OR period_text NOT IN ('Weekly', 'Monthly', 'Yearly', 'NA') THEN 'unknown_period'
                ELSE 'annualized' END AS outcome
    FROM resp
),
train_outcomes AS (
    SELECT CASE WHEN coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) THEN 'header'
                WHEN s IS NULL OR s = '' THEN 'missing_stars'
                WHEN NOT regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_stars'
                ELSE 'valid' END AS outcome
    FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_train)
),
test_outcomes AS (
    SELECT CASE WHEN coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) THEN 'header'
                WHEN s IS NULL OR s = '' THEN 'missing_stars'
                WHEN NOT regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_stars'
                ELSE 'valid' END AS outcome
    FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_test)
),
labels(source, outcome) AS (
    VALUES ('survey_lines', 'empty'), ('survey_lines', 'unbalanced_quote'), ('survey_lines', 'short'),
           ('survey_lines', 'header'), ('survey_lines', 'parsed'),
           ('survey_responses', 'sentinel'), ('survey_responses', 'no_country'), ('survey_responses', 'null_salary'),
           ('survey_responses', 'not_a_number'), ('survey_responses', 'unknown_period'), ('survey_responses', 'annualized'),
           ('review_train', 'header'), ('review_train', 'missing_stars'), ('review_train', 'bad_stars'), ('review_train', 'valid'),
           ('review_test', 'header'), ('review_test', 'missing_stars'), ('review_test', 'bad_stars'), ('review_test', 'valid')
),
counted AS (
    SELECT 'survey_lines' AS source, outcome, count(*) AS n FROM line_outcomes GROUP BY outcome
    UNION ALL SELECT 'survey_responses', outcome, count(*) FROM resp_outcomes GROUP BY outcome
    UNION ALL SELECT 'review_train', outcome, count(*) FROM train_outcomes GROUP BY outcome
    UNION ALL SELECT 'review_test', outcome, count(*) FROM test_outcomes GROUP BY outcome
)
SELECT l.source, l.outcome, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM labels l LEFT JOIN counted c ON c.source = l.source AND c.outcome = l.outcome
