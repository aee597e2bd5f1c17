-- Generation by year, country and source group.
SELECT year, country_name, source_group, sum(electricity_twh) AS electricity_twh
FROM $matched_facts
GROUP BY ALL
