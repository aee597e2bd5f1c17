-- Every k-th point of each series, scaled to the series' maximum.
SELECT *, electricity_twh / greatest(1, max(electricity_twh) OVER series) AS scaled_twh
FROM $generation_series
WINDOW series AS (PARTITION BY country_name, source_code)
QUALIFY (row_number() OVER (series ORDER BY year) - 1) % greatest(1, count(*) OVER series // 14) = 0
