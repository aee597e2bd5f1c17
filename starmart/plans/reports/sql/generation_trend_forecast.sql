-- The least-squares line through each series' last ten years, one year on.
WITH recent AS (
    SELECT *
    FROM $generation_series
    QUALIFY year > max(year) OVER (PARTITION BY country_name, source_code) - 10
),
lines AS (
    SELECT country_name, source_code, count(*)::INT AS points, max(year) + 1 AS forecast_year,
           covar_pop(electricity_twh, year) / var_pop(year) AS slope,
           avg(electricity_twh) + slope * (forecast_year - avg(year)) AS forecast
    FROM recent
    GROUP BY country_name, source_code
    HAVING count(*) >= 3
)
SELECT country_name, source_code, points, if(abs(slope) <= 1e-9, 0, slope) AS slope_twh,
       forecast_year, if(forecast <= 1e-9, 0, forecast) AS forecast_twh
FROM lines
