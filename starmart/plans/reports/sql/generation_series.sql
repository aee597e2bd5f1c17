-- Each country's yearly generation from each source, where there is any value.
SELECT country_name, source_code, year, sum(electricity_twh) AS electricity_twh
FROM $matched_facts
WHERE electricity_twh IS NOT NULL
GROUP BY ALL
