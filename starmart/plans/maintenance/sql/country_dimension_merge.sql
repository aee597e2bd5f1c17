-- The rebuilt dimension, with the versions that had started by 2015 numbered first.
WITH versions AS (
    SELECT *, start_year > 2015 AS is_new,
           start_year = max(start_year) FILTER (start_year <= 2015)
               OVER (PARTITION BY country_name, iso_code) AS was_current
    FROM $country_dimension
)
SELECT row_number() OVER (ORDER BY is_new, country_key) AS country_key, country_name, iso_code,
       population_band, gdp_per_capita_band, start_year, end_year, is_current,
       CASE WHEN is_new THEN 'inserted'
            WHEN end_year > 2015 OR is_current <> was_current THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM versions
