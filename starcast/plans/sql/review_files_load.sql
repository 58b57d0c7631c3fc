WITH split AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text,
           string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
    FROM review_lines
),
judged AS (
    SELECT *, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stars
    FROM split
    WHERE text <> 'user_id,business_id,stars' AND len(f) = 3
      AND NOT regexp_full_match(f[1], '[\x00-\x20]*') AND NOT regexp_full_match(f[2], '[\x00-\x20]*')
)
SELECT file_name, line_no, f[1] AS user_id, f[2] AS business_id, CAST(stars AS DOUBLE) AS rating
FROM judged
WHERE regexp_full_match(stars, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
