-- Totals at three levels of source, per decade and over all time.
SELECT decade, source_group, source_name, count(*) AS fact_rows,
       count(DISTINCT country_name) AS countries, sum(electricity_twh) AS electricity_twh
FROM $matched_facts
GROUP BY ROLLUP (decade), ROLLUP (source_group, source_name)
HAVING count(*) > 0
