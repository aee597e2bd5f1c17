-- The facts whose three keys match, with every attribute of their dimensions.
SELECT *
FROM fact_energy_generation
JOIN dim_date USING (date_key)
JOIN dim_country USING (country_key)
JOIN dim_energy_source USING (source_key)
