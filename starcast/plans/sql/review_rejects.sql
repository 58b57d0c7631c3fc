SELECT 'train' AS source, user_id, business_id, stars,
       CASE WHEN coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) THEN 'header'
            WHEN s IS NULL OR s = '' THEN 'missing_stars'
            ELSE 'bad_stars' END AS reason
FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_train)
WHERE coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) OR s IS NULL OR NOT regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
UNION ALL
SELECT 'test' AS source, user_id, business_id, stars,
       CASE WHEN coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) THEN 'header'
            WHEN s IS NULL OR s = '' THEN 'missing_stars'
            ELSE 'bad_stars' END AS reason
FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_test)
WHERE coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) OR s IS NULL OR NOT regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
