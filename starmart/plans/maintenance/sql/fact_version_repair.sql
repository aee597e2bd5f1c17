-- The whole fact, with each misplaced row on the version that holds its year, if there is one.
SELECT fact.* REPLACE (coalesce(valid_country_key, fact.country_key) AS country_key)
FROM fact_energy_generation fact
LEFT JOIN dim_date USING (date_key)
LEFT JOIN $audit_fact_versions USING (country_key, year)
