-- The years between two neighboring points, on the straight line that joins them.
WITH steps AS (
    SELECT country_name, source_code, year AS previous_year, electricity_twh AS previous_twh,
           lead(year) OVER in_time AS next_year, lead(electricity_twh) OVER in_time AS next_twh
    FROM $generation_series
    WINDOW in_time AS (PARTITION BY country_name, source_code ORDER BY year)
)
SELECT country_name, source_code, year, previous_year, next_year,
       (previous_twh * (next_year - year) + next_twh * (year - previous_year))
           / (next_year - previous_year) AS estimated_twh
FROM (SELECT *, unnest(range(previous_year + 1, next_year))::INT AS year FROM steps)
