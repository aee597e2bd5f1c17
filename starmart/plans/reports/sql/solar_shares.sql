-- Each country's greatest reported solar share per year.
SELECT country_name, year, max(electricity_share_pct) AS solar_share_pct
FROM $matched_facts
WHERE source_code = 'solar'
GROUP BY ALL
HAVING solar_share_pct IS NOT NULL
