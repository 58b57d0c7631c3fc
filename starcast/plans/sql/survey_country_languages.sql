WITH people AS (
    SELECT DISTINCT respondent, languages,
           replace(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS country
    FROM survey_responses
),
named AS (
    SELECT DISTINCT country, respondent, regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS language
    FROM (SELECT country, respondent, unnest(string_split(languages, ';')) AS entry FROM people WHERE country <> '')
),
kept AS (SELECT * FROM named WHERE language NOT IN ('', 'NA')),
totals AS (SELECT country, count(DISTINCT respondent) AS n FROM kept GROUP BY country),
counts AS (SELECT country, language, count(*) AS n_respondents FROM kept GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n_respondents DESC, language) AS rank FROM counts)
SELECT country, CAST(rank AS INTEGER) AS rank, language, n_respondents, n_respondents / totals.n AS share
FROM ranked JOIN totals USING (country)
WHERE rank <= 10
