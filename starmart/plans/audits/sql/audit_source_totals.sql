-- All-time generation per source, whatever the other keys.
SELECT source_name, source_group, round(sum(electricity_twh), 4) AS total_electricity_twh
FROM fact_energy_generation
JOIN dim_energy_source USING (source_key)
GROUP BY ALL
