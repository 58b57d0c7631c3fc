WITH train_valid AS (
    SELECT user_id, business_id, CAST(s AS DOUBLE) AS rating, review_ts
    FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_train)
    WHERE NOT coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) AND regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
),
per_business AS (
    SELECT business_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_raters FROM train_valid GROUP BY business_id
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, business_id) AS INTEGER) AS rank,
       business_id, n_rows, n_raters, n_rows / (SELECT count(*) FROM train_valid) AS share
FROM per_business
ORDER BY n_rows DESC, business_id
LIMIT 20
