WITH split AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text,
           string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
    FROM review_lines
),
judged AS (
    SELECT file_name, line_no,
           CASE WHEN text = 'user_id,business_id,stars' THEN 'header'
                WHEN len(f) <> 3 THEN 'field_count'
                WHEN regexp_full_match(f[1], '[\x00-\x20]*') OR regexp_full_match(f[2], '[\x00-\x20]*') THEN 'blank_key'
                WHEN NOT regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[\x00-\x20]*') THEN 'bad_stars'
                ELSE 'rating' END AS kind
    FROM split
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (kind = 'header') AS n_headers,
       count(*) FILTER (kind = 'rating') AS n_ratings,
       count(*) FILTER (kind NOT IN ('header', 'rating')) AS n_rejects,
       min(line_no) FILTER (kind NOT IN ('header', 'rating')) AS first_bad_line,
       min_by(kind, line_no) FILTER (kind NOT IN ('header', 'rating')) AS first_reason,
       count(*) FILTER (kind NOT IN ('header', 'rating')) = 0 AS accepted
FROM judged
GROUP BY file_name
