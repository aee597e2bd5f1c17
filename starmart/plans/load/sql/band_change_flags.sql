-- The accepted country-years with their bands, flagged and numbered where the bands change.
WITH flagged AS (
    SELECT country_name, iso_code, year, population_band, gdp_per_capita_band,
           ([population_band, gdp_per_capita_band] IS DISTINCT FROM
            lag([population_band, gdp_per_capita_band]) OVER in_time)::INT AS new_version_flag
    FROM $country_year_metrics
    SEMI JOIN $accepted_rows USING (country_name, iso_code, year)
    WINDOW in_time AS (PARTITION BY country_name, iso_code ORDER BY year)
)
SELECT *, (sum(new_version_flag) OVER so_far)::BIGINT AS version_number
FROM flagged
WINDOW so_far AS (PARTITION BY country_name, iso_code ORDER BY year)
