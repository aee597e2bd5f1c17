-- Each country's yearly renewable share, where its total is above zero.
WITH totals AS (
    SELECT year, country_name,
           coalesce(sum(electricity_twh) FILTER (source_group = 'Renewable'), 0) AS renewable_twh,
           sum(electricity_twh) AS total_modeled_twh
    FROM $matched_facts
    GROUP BY ALL
)
SELECT *,
       sign(renewable_twh) * floor(abs(1e4 * renewable_twh / total_modeled_twh) + 0.5 + 1e-7) / 100
           AS renewable_share_pct
FROM totals
WHERE total_modeled_twh > 0
