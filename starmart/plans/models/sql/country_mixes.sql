-- Each source's fraction of all that a country generated, counting positive values only.
SELECT country_name, source_code,
       sum(electricity_twh) / sum(sum(electricity_twh)) OVER (PARTITION BY country_name) AS fraction
FROM $matched_facts
WHERE electricity_twh > 0
GROUP BY country_name, source_code
