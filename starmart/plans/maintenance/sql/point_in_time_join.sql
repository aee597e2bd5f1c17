-- Each revision with every version that holds its year.
SELECT DISTINCT revision_id, country_key, country_name, iso_code, year, source_code,
       electricity_twh, population_band, gdp_per_capita_band
FROM observation_revisions
JOIN dim_country USING (country_name, iso_code)
WHERE start_year <= year AND year <= end_year
