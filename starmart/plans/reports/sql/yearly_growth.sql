-- Each point of a series against all the points up to it.
WITH series AS $generation_series
SELECT country_name, source_code, point.year, point.electricity_twh,
       point.electricity_twh / max(past.electricity_twh)
           FILTER (past.year = point.year - 1 AND past.electricity_twh > 0) AS growth_factor,
       avg(past.electricity_twh) FILTER (past.year > point.year - 5) AS mean_5y_twh,
       sum(past.electricity_twh) AS cumulative_twh
FROM series point
JOIN series past USING (country_name, source_code)
WHERE past.year <= point.year
GROUP BY country_name, source_code, point.year, point.electricity_twh
