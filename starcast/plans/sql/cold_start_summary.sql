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
current AS (
    SELECT user_id, business_id, rating, review_ts, n_rows
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY user_id, business_id
                                  ORDER BY review_ts DESC NULLS LAST, rating DESC) AS rn,
               count(*) OVER (PARTITION BY user_id, business_id) AS n_rows
        FROM train_valid
    )
    WHERE rn = 1
),
classes AS (
    SELECT t.user_id, t.business_id,
           t.user_id IN (SELECT user_id FROM current) AS user_known,
           t.business_id IN (SELECT business_id FROM current) AS business_known,
           EXISTS (SELECT 1 FROM current c WHERE c.user_id = t.user_id AND c.business_id = t.business_id) AS pair_known
    FROM test_valid t
),
cased AS (
    SELECT *, CASE WHEN user_known AND business_known THEN 'both_known'
                   WHEN user_known THEN 'new_business'
                   WHEN business_known THEN 'new_user'
                   ELSE 'both_new' END AS c
    FROM classes
)
SELECT k.c AS "case", count(x.c) AS n_rows, count(DISTINCT x.user_id) AS n_users,
       count(DISTINCT x.business_id) AS n_businesses, count(*) FILTER (WHERE x.pair_known) AS n_pair_known
FROM (VALUES ('both_known'), ('new_business'), ('new_user'), ('both_new')) k(c)
LEFT JOIN cased x ON x.c = k.c
GROUP BY k.c
