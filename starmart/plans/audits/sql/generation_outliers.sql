-- The values over five times the median of those up to three years away.
WITH series AS $generation_series
SELECT country_name, source_code, point.year, point.electricity_twh, count(*)::INT AS neighbors,
       median(near.electricity_twh) AS neighbor_median,
       point.electricity_twh / neighbor_median AS ratio
FROM series point
JOIN series near USING (country_name, source_code)
WHERE abs(near.year - point.year) BETWEEN 1 AND 3
GROUP BY country_name, source_code, point.year, point.electricity_twh
HAVING neighbors >= 2 AND neighbor_median > 0 AND round(ratio, 6) > 5
