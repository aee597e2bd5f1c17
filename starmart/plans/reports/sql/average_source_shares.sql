-- The focus country's mean shares.
SELECT year, source_name, mean_share AS electricity_share_pct
FROM $mean_shares
WHERE country_name = 'Brazil'
