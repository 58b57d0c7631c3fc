WITH cleaned AS (
    SELECT salary,
           replace(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country,
           replace(replace(regexp_replace(salary, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', ''), ',', '') AS amount_text,
           regexp_replace(salary_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS period_text
    FROM survey_responses
),
kept AS (
    SELECT country,
           CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND period_text IN ('Weekly', 'Monthly', 'Yearly', 'NA')
                THEN CAST(amount_text AS DOUBLE) * CASE WHEN period_text = 'Weekly' THEN 52
                                                        WHEN period_text = 'Monthly' THEN 12 ELSE 1 END
           END AS v
    FROM cleaned
    WHERE (salary IS NULL OR salary NOT IN ('NA', '0'))
      AND country IS NOT NULL AND country <> ''
)
SELECT country,
       count(*) AS n_respondents,
       count(v) AS n_salaried,
       CASE WHEN min(v) IS NOT NULL THEN CAST(trunc(least(greatest(min(v), -2147483648), 2147483647)) AS INTEGER) END AS min_salary,
       CASE WHEN max(v) IS NOT NULL THEN CAST(trunc(least(greatest(max(v), -2147483648), 2147483647)) AS INTEGER) END AS max_salary,
       round_even(avg(v) * 100, 0) / 100 AS avg_salary
FROM kept
GROUP BY country
