-- The changes of band between a country's neighboring versions.
WITH bands AS (
    SELECT *, unnest(['population', 'gdp_per_capita']) AS band_type,
           unnest([population_band, gdp_per_capita_band]) AS to_band
    FROM dim_country
),
steps AS (
    SELECT *, lag(to_band) OVER (PARTITION BY band_type, country_name, iso_code
                                 ORDER BY start_year, end_year, country_key) AS from_band
    FROM bands
)
SELECT band_type, (floor(start_year / 10) * 10)::INT AS decade, from_band, to_band,
       count(*) AS transitions, count(DISTINCT (country_name, iso_code)) AS countries
FROM steps
WHERE from_band <> to_band
GROUP BY ALL
