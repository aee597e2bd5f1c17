-- Each version's new key, with the facts that it held under the old one.
SELECT version.country_key AS old_country_key,
       row_number() OVER (ORDER BY country_name, iso_code, start_year, end_year,
                                   version.country_key) AS new_country_key,
       count(fact.country_key) AS fact_rows, sum(electricity_twh) AS electricity_twh
FROM dim_country version
LEFT JOIN fact_energy_generation fact ON fact.country_key = version.country_key
GROUP BY version.country_key, country_name, iso_code, start_year, end_year
