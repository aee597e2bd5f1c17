-- The years whose largest source differs from that of the country's previous year with one.
WITH leaders AS (
    SELECT DISTINCT ON (country_name, year) *
    FROM $generation_series
    WHERE electricity_twh > 0
    ORDER BY round(electricity_twh, 6) DESC, source_code
)
SELECT country_name, year, lag(year) OVER in_time AS previous_year,
       lag(source_code) OVER in_time AS from_source, source_code AS to_source,
       electricity_twh AS leader_twh
FROM leaders
WINDOW in_time AS (PARTITION BY country_name ORDER BY year)
QUALIFY from_source <> to_source
