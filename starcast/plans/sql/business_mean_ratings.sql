WITH train_valid AS (
    SELECT user_id, business_id, CAST(s AS DOUBLE) AS rating, review_ts
    FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_train)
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
)
SELECT business_id, count(*) AS n_raters, avg(rating) AS mean_rating FROM current GROUP BY business_id
