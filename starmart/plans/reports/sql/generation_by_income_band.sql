-- Every fact twice: under its own version's band, and under that of its country's last version.
WITH bands AS (
    SELECT 'as_was' AS basis, country_key, gdp_per_capita_band AS band FROM dim_country
    UNION ALL
    SELECT 'as_is', country_key,
           first(gdp_per_capita_band) OVER (
               PARTITION BY country_name, iso_code
               ORDER BY end_year DESC, start_year DESC, country_key DESC)
    FROM dim_country
)
SELECT basis, year, band AS gdp_per_capita_band, count(DISTINCT country_name) AS countries,
       sum(electricity_twh) AS total_twh,
       coalesce(sum(electricity_twh) FILTER (source_group = 'Renewable'), 0) AS renewable_twh
FROM $matched_facts
JOIN bands USING (country_key)
WHERE electricity_twh IS NOT NULL
GROUP BY basis, year, band
