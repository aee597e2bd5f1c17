-- Each country's last thirty years by its sources, with missing cells as zero.
WITH cells AS (
    SELECT * FROM $mean_shares QUALIFY year >= max(year) OVER (PARTITION BY country_name) - 29
)
SELECT country_name, year, source_name, coalesce(mean_share, 0) AS electricity_share_pct,
       mean_share IS NOT NULL AS observed,
       greatest(0, electricity_share_pct
                   / greatest(1, max(mean_share) OVER (PARTITION BY country_name))) AS intensity
FROM (SELECT DISTINCT country_name, year FROM cells)
JOIN (SELECT DISTINCT country_name, source_name FROM cells) USING (country_name)
LEFT JOIN cells USING (country_name, year, source_name)
