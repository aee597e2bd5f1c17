-- The focus country's yearly solar, wind and hydro generation.
SELECT year, source_name, sum(electricity_twh) AS electricity_twh
FROM $matched_facts
WHERE country_name = 'Brazil' AND source_name IN ('Solar', 'Wind', 'Hydro')
GROUP BY ALL
