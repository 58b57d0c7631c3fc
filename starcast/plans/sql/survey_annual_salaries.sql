WITH cleaned AS (
    SELECT respondent,
           salary,
           replace(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country,
           replace(replace(regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', ''), ',', '') AS amount_text,
           regexp_replace(salary_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary_type
    FROM survey_responses
),
usable AS (
    SELECT respondent,
           country,
           CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(amount_text AS DOUBLE) END AS salary_amount,
           CASE WHEN salary_type = 'NA' THEN 'Yearly' ELSE salary_type END AS period
    FROM cleaned
    WHERE (salary IS NULL OR salary NOT IN ('NA', '0'))
      AND country IS NOT NULL AND country <> ''
)
SELECT respondent, country, period,
       salary_amount * CASE period WHEN 'Weekly' THEN 52 WHEN 'Monthly' THEN 12 ELSE 1 END AS annual_salary
FROM usable
WHERE salary_amount IS NOT NULL AND period IN ('Weekly', 'Monthly', 'Yearly')
