-- Each source's producers from the largest down, with the fraction that they hold so far.
WITH fractions AS (
    SELECT year, source_code, electricity_twh,
           electricity_twh / sum(electricity_twh) OVER market AS fraction,
           sum(electricity_twh) OVER (market ORDER BY electricity_twh DESC, country_name)
               / sum(electricity_twh) OVER market AS held
    FROM $generation_series
    WHERE electricity_twh > 0
    WINDOW market AS (PARTITION BY year, source_code)
)
SELECT year, source_code, count(*) AS producers, sum(electricity_twh) AS total_twh,
       max(fraction) AS largest_fraction, sum(fraction * fraction) AS concentration_index,
       1 + count(*) FILTER (round(held, 9) < 0.8) AS countries_for_80_pct
FROM fractions
GROUP BY ALL
