-- Each district's first-ranked load, combined per fact key.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY date_key, country_key, source_key
        ORDER BY created_at DESC, electricity_twh DESC NULLS LAST,
                 electricity_share_pct DESC NULLS LAST, population DESC NULLS LAST,
                 gdp DESC NULLS LAST) AS place,
        count(*) OVER (PARTITION BY date_key, country_key, source_key) AS loads
    FROM fact_district_generation
    WHERE date_key IS NOT NULL AND country_key IS NOT NULL AND source_key IS NOT NULL
), survivors AS (
    SELECT * FROM ranked
    QUALIFY place = min(place) OVER (PARTITION BY date_key, country_key, source_key, district_id)
)
SELECT date_key, country_key, source_key, sum(electricity_twh) AS electricity_twh,
       avg(electricity_share_pct) AS electricity_share_pct,
       max(population) FILTER (place = 1) AS population, max(gdp) FILTER (place = 1) AS gdp,
       max(created_at) AS created_at, count(*) AS districts,
       max(loads) - count(*) AS superseded_rows
FROM survivors
GROUP BY date_key, country_key, source_key
