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
test_pairs AS (SELECT DISTINCT user_id, business_id FROM test_valid),
user_stats AS (SELECT user_id, avg(rating) AS m, count(*) AS n FROM current GROUP BY user_id),
biz_stats AS (SELECT business_id, avg(rating) AS m, count(*) AS n FROM current GROUP BY business_id),
support AS (
    SELECT t.user_id, t.business_id,
           count(*) AS n_history,
           count(*) FILTER (WHERE coalesce(s.sim, 0) <> 0) AS n_neighbors,
           sum(h.rating * s.sim) FILTER (WHERE coalesce(s.sim, 0) <> 0) AS num,
           coalesce(sum(abs(s.sim)) FILTER (WHERE coalesce(s.sim, 0) <> 0), 0.0) AS sum_abs_sim,
           bool_or(h.business_id = t.business_id) AS self_rated
    FROM test_pairs t
    JOIN current h ON h.user_id = t.user_id
    LEFT JOIN sims s ON s.i = t.business_id AND s.j = h.business_id
    WHERE t.business_id IN (SELECT business_id FROM biz_stats)
    GROUP BY t.user_id, t.business_id
),
pair_pred AS (
    SELECT t.user_id, t.business_id,
           CASE WHEN u.user_id IS NOT NULL AND b.business_id IS NOT NULL AND coalesce(p.n_neighbors, 0) > 0 THEN p.num / p.sum_abs_sim
                WHEN u.user_id IS NOT NULL AND b.business_id IS NOT NULL THEN 3.0
                WHEN u.user_id IS NOT NULL THEN u.m
                WHEN b.business_id IS NOT NULL THEN b.m
                ELSE 3.0 END AS prediction,
           CASE WHEN u.user_id IS NOT NULL AND b.business_id IS NOT NULL AND coalesce(p.n_neighbors, 0) > 0 THEN 'neighbors'
                WHEN u.user_id IS NOT NULL AND b.business_id IS NOT NULL THEN 'no_overlap'
                WHEN u.user_id IS NOT NULL THEN 'user_mean'
                WHEN b.business_id IS NOT NULL THEN 'item_mean'
                ELSE 'default' END AS method
    FROM test_pairs t
    LEFT JOIN user_stats u ON u.user_id = t.user_id
    LEFT JOIN biz_stats b ON b.business_id = t.business_id
    LEFT JOIN support p ON p.user_id = t.user_id AND p.business_id = t.business_id
),
preds AS (
    SELECT tv.user_id, tv.business_id, tv.rating AS stars, pp.prediction, pp.method
    FROM test_valid tv JOIN pair_pred pp ON pp.user_id = tv.user_id AND pp.business_id = tv.business_id
),
bands AS (
    SELECT CASE WHEN e >= 0 AND e < 4 THEN CAST(floor(e) AS INTEGER) WHEN e >= 4 AND e <= 5 THEN 4 END AS band
    FROM (SELECT abs(stars - round(prediction, 6)) AS e FROM preds)
)
SELECT CAST(r.band AS INTEGER) AS band, count(b.band) AS n_rows
FROM range(5) r(band) LEFT JOIN bands b ON b.band = r.band
GROUP BY r.band
