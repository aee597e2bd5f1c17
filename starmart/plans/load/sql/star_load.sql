-- One fact per accepted value, keyed by the newest version that had started by its year.
WITH accepted_values AS (
    SELECT DISTINCT *
    FROM $source_observations
    SEMI JOIN $accepted_rows USING (country_name, iso_code, year)
    JOIN $energy_sources USING (source_code)
    WHERE electricity_twh IS NOT NULL
),
versions AS (SELECT country_key, country_name, iso_code, start_year AS year FROM $country_dimension)
SELECT year * 10000 + 101 AS date_key, country_key, source_key, electricity_twh,
       electricity_share_pct, population, gdp, TIMESTAMP '2027-01-01' AS created_at
FROM accepted_values
ASOF JOIN versions USING (country_name, iso_code, year)
