WITH per_raw AS (
    SELECT country AS country_raw,
           replace(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country,
           count(*) AS n_rows
    FROM survey_responses
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT country_raw, country, n_rows, count(*) OVER (PARTITION BY country) AS n_variants
FROM per_raw
