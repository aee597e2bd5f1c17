-- Every extract row under the first outcome that applies to it.
WITH accepted AS (SELECT country_name, iso_code, year, true AS is_accepted FROM $accepted_rows),
judged AS (
    SELECT CASE
               WHEN country_name IS NULL THEN 'no_country'
               WHEN year IS NULL THEN 'no_year'
               WHEN iso_code IS NULL THEN 'no_code'
               WHEN length(iso_code) <> 3 THEN 'bad_code'
               WHEN is_accepted IS NULL THEN 'conflict'
               WHEN row_number() OVER (PARTITION BY country_name, iso_code, year) > 1 THEN 'repeat'
               WHEN list_count(amounts) = 0 THEN 'no_generation'
               ELSE 'loaded'
           END AS verdict
    FROM (SELECT *, [*COLUMNS('_electricity')] AS amounts FROM $typed_extract)
    LEFT JOIN accepted USING (country_name, iso_code, year)
)
SELECT outcome, count(verdict) AS row_count
FROM unnest(['no_country', 'no_year', 'no_code', 'bad_code', 'conflict', 'repeat', 'no_generation',
             'loaded']) AS outcomes(outcome)
LEFT JOIN judged ON verdict = outcome
GROUP BY ALL
