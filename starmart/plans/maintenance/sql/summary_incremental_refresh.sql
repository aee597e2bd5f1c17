-- The summary rebuilt in full from the corrected fact, marking the country-years with a change.
WITH rebuilt AS (
    SELECT year, country_name, source_group, sum(electricity_twh) AS electricity_twh
    FROM $fact_upsert
    JOIN dim_date USING (date_key)
    JOIN dim_country USING (country_key)
    JOIN dim_energy_source USING (source_key)
    GROUP BY ALL
),
touched AS (SELECT DISTINCT year, country_name, true AS is_touched FROM $fact_changes)
SELECT rebuilt.*, is_touched IS NOT NULL AS refreshed
FROM rebuilt
LEFT JOIN touched USING (year, country_name)
