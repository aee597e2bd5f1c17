-- The ten greatest renewable totals of the latest year.
SELECT year, country_name, electricity_twh AS renewable_twh
FROM $generation_by_group
WHERE source_group = 'Renewable'
ORDER BY round(electricity_twh, 6) DESC NULLS LAST, country_name
LIMIT 10
