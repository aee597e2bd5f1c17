-- A full rebuild from the merged country-years, which stand in for the extract's banded rows.
WITH newer AS $new_release_by_source,
merged AS (
    SELECT *, TIMESTAMP '2027-02-01' AS created_at FROM newer
    UNION ALL
    SELECT *, TIMESTAMP '2027-01-01'
    FROM $accepted_by_source ANTI JOIN newer USING (country_name, iso_code, year)
), merged_extract AS (
    SELECT * FROM energy_raw WHERE false
    UNION ALL BY NAME
    SELECT DISTINCT country_name AS country, iso_code, year::VARCHAR AS year,
           population::VARCHAR AS population, gdp::VARCHAR AS gdp
    FROM merged
), rebuilt AS (WITH energy_raw AS (FROM merged_extract) FROM $country_dimension)
SELECT country_name, iso_code, year, source_code, electricity_twh, electricity_share_pct,
       population, gdp, population_band, gdp_per_capita_band, start_year, end_year, is_current,
       created_at
FROM merged JOIN rebuilt USING (country_name, iso_code)
WHERE year BETWEEN start_year AND end_year AND electricity_twh IS NOT NULL
