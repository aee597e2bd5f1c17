-- Each matched fact with its main attributes.
SELECT year, decade, country_name, iso_code, population_band, gdp_per_capita_band, source_code,
       source_group, electricity_twh, electricity_share_pct
FROM $matched_facts
