WITH train_valid AS (
    SELECT user_id, business_id, CAST(s AS DOUBLE) AS rating, review_ts
    FROM (SELECT *, regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM review_train)
    WHERE NOT coalesce((user_id = 'user_id' AND business_id = 'business_id' AND stars IS NOT DISTINCT FROM 'stars'), false) AND regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
),
per_business AS (
    SELECT business_id, count(*) AS n FROM train_valid GROUP BY business_id
),
bucketed AS (
    SELECT CAST(list_reduce(flatten(list_transform(string_split(business_id, ''), lambda c:
        CASE WHEN unicode(c) > 65535
             THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
             ELSE [unicode(c)] END)), lambda acc, x: (acc * 31 + x) % 4294967296, CAST(0 AS BIGINT)) % 8 AS INTEGER) AS bucket, n
    FROM per_business
)
SELECT r.bucket, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(n) AS n_businesses,
       CAST(coalesce(max(n), 0) AS BIGINT) AS max_business_rows
FROM range(8) r(bucket) LEFT JOIN bucketed b2 ON b2.bucket = r.bucket
GROUP BY r.bucket
