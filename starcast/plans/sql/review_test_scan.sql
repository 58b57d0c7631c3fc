WITH test_valid AS (
    SELECT user_id, business_id, CAST(s AS DOUBLE) AS rating
    FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_test)
    WHERE NOT coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) AND regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
)
SELECT user_id, business_id, rating FROM test_valid
