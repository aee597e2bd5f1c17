-- The fact rows with a key that no dimension row has.
SELECT *, (date_key IN (SELECT date_key FROM dim_date)) IS NOT TRUE AS no_date,
       (country_key IN (SELECT country_key FROM dim_country)) IS NOT TRUE AS no_country,
       (source_key IN (SELECT source_key FROM dim_energy_source)) IS NOT TRUE AS no_source
FROM fact_energy_generation
WHERE no_date OR no_country OR no_source
