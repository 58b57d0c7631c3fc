WITH train_valid AS (
    SELECT user_id, business_id, CAST(s AS DOUBLE) AS rating, review_ts
    FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_train)
    WHERE NOT coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) AND regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
),
keys AS (
    SELECT DISTINCT 'user' AS kind, user_id AS key FROM train_valid
    UNION ALL
    SELECT DISTINCT 'business' AS kind, business_id AS key FROM train_valid
)
SELECT kind, key, CAST(row_number() OVER (PARTITION BY kind ORDER BY key) AS INTEGER) AS id FROM keys
