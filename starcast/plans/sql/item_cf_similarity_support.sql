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
pair_sums AS (
    SELECT a.business_id AS i, b.business_id AS j, count(*) AS n_common,
           sum(a.rating * b.rating) AS dot, sum(a.rating * a.rating) AS sa, sum(b.rating * b.rating) AS sb
    FROM current a JOIN current b ON a.user_id = b.user_id
    GROUP BY a.business_id, b.business_id
),
sims AS (
    SELECT i, j, n_common,
           CASE WHEN sqrt(sa) * sqrt(sb) > 0 THEN dot / (sqrt(sa) * sqrt(sb)) ELSE 0.0 END AS sim
    FROM pair_sums
),
used AS (
    SELECT t.user_id, t.business_id, s.n_common, s.sim
    FROM (SELECT DISTINCT user_id, business_id FROM test_valid) t
    JOIN current h ON h.user_id = t.user_id AND h.business_id <> t.business_id
    JOIN sims s ON s.i = t.business_id AND s.j = h.business_id
    WHERE t.business_id IN (SELECT business_id FROM current) AND s.sim <> 0
)
SELECT n_common, count(*) AS n_contributions,
       count(DISTINCT user_id || chr(1) || business_id) AS n_test_pairs,
       avg(abs(sim)) AS mean_abs_sim
FROM used GROUP BY n_common
