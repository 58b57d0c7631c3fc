WITH kept AS (
    SELECT replace(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country
    FROM survey_responses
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
