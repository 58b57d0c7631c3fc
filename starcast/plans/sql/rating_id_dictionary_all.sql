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
all_keys AS (
    SELECT 'user' AS kind, user_id AS key FROM train_valid
    UNION SELECT 'user', user_id FROM test_valid
    UNION SELECT 'business', business_id FROM train_valid
    UNION SELECT 'business', business_id FROM test_valid
),
dict AS (
    SELECT kind, key, CAST(row_number() OVER (PARTITION BY kind ORDER BY key) AS INTEGER) AS id,
           (kind = 'user' AND key IN (SELECT user_id FROM train_valid))
           OR (kind = 'business' AND key IN (SELECT business_id FROM train_valid)) AS in_train
    FROM all_keys
)
SELECT kind, key, id, in_train FROM dict
