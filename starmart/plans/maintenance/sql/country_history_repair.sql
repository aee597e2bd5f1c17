-- Every held year under its greatest key, cut into versions anew, with the facts of those years.
WITH years AS (
    SELECT *, unnest(generate_series(least(start_year, end_year), greatest(start_year, end_year)))
              AS year
    FROM dim_country
), held AS (
    SELECT country_name, iso_code, year::INT AS year,
           arg_max([population_band, gdp_per_capita_band], country_key) AS bands
    FROM years GROUP BY ALL
), flagged AS (
    SELECT *, bands IS DISTINCT FROM lag(bands) OVER in_time AS changed
    FROM held WINDOW in_time AS (PARTITION BY country_name, iso_code ORDER BY year)
), versions AS (
    SELECT country_key, country_name, iso_code, bands[1] AS population_band,
           bands[2] AS gdp_per_capita_band, min(year) AS start_year, max(year) AS end_year
    FROM (SELECT *, (sum(changed::INT) OVER (ORDER BY country_name, iso_code, year))::BIGINT
                    AS country_key FROM flagged)
    GROUP BY ALL
), facts AS (
    SELECT country_name, iso_code, year, electricity_twh
    FROM fact_energy_generation JOIN dim_date USING (date_key) JOIN dim_country USING (country_key)
), current AS (
    SELECT *, end_year = max(end_year) OVER (PARTITION BY country_name, iso_code) AS is_current
    FROM versions
)
SELECT v.*, count(f.year) AS fact_rows, sum(f.electricity_twh) AS electricity_twh
FROM current v LEFT JOIN facts f ON f.country_name = v.country_name AND f.iso_code = v.iso_code
                                AND f.year BETWEEN v.start_year AND v.end_year
GROUP BY ALL
