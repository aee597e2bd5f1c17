-- The annual summary of the star that the extract loads.
SELECT date_key // 10000 AS year, country_name, source_group,
       sum(electricity_twh) AS electricity_twh
FROM $star_load
JOIN $country_dimension USING (country_key)
JOIN $energy_sources USING (source_key)
GROUP BY ALL
