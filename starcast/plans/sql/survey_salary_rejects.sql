WITH cleaned AS (
    SELECT respondent,
           salary AS salary_raw,
           salary_type AS salary_type_raw,
           replace(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country,
           regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary_trimmed,
           replace(replace(regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', ''), ',', '') AS amount_text,
           regexp_replace(salary_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS period_text
    FROM survey_responses
),
classified AS (
    SELECT respondent, country, salary_raw, salary_type_raw,
           CASE WHEN salary_trimmed IS NULL OR salary_trimmed = '' THEN 'null_salary'
                WHEN NOT regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number'
                WHEN period_text IS NULL OR period_text NOT IN ('Weekly', 'Monthly', 'Yearly', 'NA') THEN 'unknown_period'
           END AS reason
    FROM cleaned
    WHERE (salary_raw IS NULL OR salary_raw NOT IN ('NA', '0'))
      AND country IS NOT NULL AND country <> ''
)
SELECT respondent, country, salary_raw AS salary, salary_type_raw AS salary_type, reason
FROM classified
WHERE reason IS NOT NULL
