-- Generation per person by year and population band, with each country's population taken once.
WITH countries AS (
    SELECT year, population_band, max(population) AS people, sum(electricity_twh) AS twh,
           coalesce(sum(electricity_twh) FILTER (is_low_carbon), 0) AS low_carbon_twh
    FROM $matched_facts
    WHERE electricity_twh IS NOT NULL
    GROUP BY year, population_band, country_name, iso_code
)
SELECT year, population_band, count(*) AS countries, sum(people) AS population,
       1e9 * sum(twh) / sum(people) AS kwh_per_person,
       1e9 * sum(low_carbon_twh) / sum(people) AS low_carbon_kwh_per_person
FROM countries
WHERE people > 0
GROUP BY ALL
