-- The untouched fact rows, and one row per winner that doesn't withdraw its figure.
WITH changes AS $fact_changes
SELECT * FROM fact_energy_generation ANTI JOIN changes USING (date_key, country_key, source_key)
UNION ALL
SELECT date_key, country_key, source_key, electricity_twh, electricity_share_pct, population, gdp,
       revised_at
FROM changes
WHERE electricity_twh IS NOT NULL
