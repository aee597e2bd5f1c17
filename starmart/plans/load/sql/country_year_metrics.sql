-- The distinct population and GDP figures. A band is picked by the number of edges passed.
WITH figures AS (
    SELECT DISTINCT country_name, iso_code, year, population, gdp,
           CASE WHEN population > 0 THEN population END AS people,
           CASE WHEN gdp > 0 THEN gdp / people END AS gdp_per_capita
    FROM $country_rows
)
SELECT country_name, iso_code, year, population, gdp,
       coalesce(
           ['Até 1 milhão', '1 a 10 milhões', '10 a 100 milhões', 'Acima de 100 milhões']
               [1 + (people > 1e6)::INT + (people > 1e7)::INT + (people > 1e8)::INT],
           'Unknown') AS population_band,
       coalesce(
           ['Baixo', 'Médio', 'Alto']
               [1 + (gdp_per_capita >= 5000)::INT + (gdp_per_capita >= 20000)::INT],
           'Unknown') AS gdp_per_capita_band,
       gdp_per_capita
FROM figures
