-- One row per country version, numbered by name, code and time.
SELECT rank() OVER (ORDER BY country_name, iso_code, version_number) AS country_key,
       country_name, iso_code, any_value(population_band) AS population_band,
       any_value(gdp_per_capita_band) AS gdp_per_capita_band,
       min(year) AS start_year, max(year) AS end_year,
       version_number = count(*) OVER (PARTITION BY country_name, iso_code) AS is_current
FROM $band_change_flags
GROUP BY country_name, iso_code, version_number
