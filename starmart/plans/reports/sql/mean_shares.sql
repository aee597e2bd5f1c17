-- The mean reported share per country, year and source.
SELECT country_name, year, source_code, source_name, avg(electricity_share_pct) AS mean_share
FROM $matched_facts
GROUP BY ALL
HAVING mean_share IS NOT NULL
