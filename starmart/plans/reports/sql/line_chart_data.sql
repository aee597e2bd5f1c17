-- The trend chart's points with their scale, markers and ticks.
WITH points AS (SELECT * FROM $renewable_evolution WHERE electricity_twh IS NOT NULL)
SELECT *, ceil(greatest(max(electricity_twh) OVER (), 1) / 10) * 10 AS axis_max,
       electricity_twh / axis_max AS height_fraction,
       (row_number() OVER (PARTITION BY source_name ORDER BY year) - 1)
           % greatest(1, count(*) OVER (PARTITION BY source_name) // 14) = 0 AS is_marker,
       (dense_rank() OVER (ORDER BY year) - 1) % greatest(1, count(DISTINCT year) OVER () // 8) = 0
           OR year = max(year) OVER () AS is_tick
FROM points
