WITH train_valid AS (
    SELECT user_id, business_id, CAST(s AS DOUBLE) AS rating, review_ts
    FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_train)
    WHERE NOT coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) AND regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
),
test_valid AS (
    SELECT user_id, business_id, CAST(s AS DOUBLE) AS rating
    FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_test)
    WHERE NOT coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) AND regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
),
both_sources AS (
    SELECT 'train' AS source, rating FROM train_valid UNION ALL SELECT 'test', rating FROM test_valid
)
SELECT source, rating, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM both_sources GROUP BY source, rating
