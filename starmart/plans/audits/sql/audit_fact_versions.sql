-- The facts outside their version's range, with the version that does hold their year.
WITH misplaced AS (
    SELECT country_key, year, country_name, iso_code, count(*) AS fact_rows
    FROM fact_energy_generation
    JOIN dim_date USING (date_key)
    JOIN dim_country USING (country_key)
    WHERE year < start_year OR year > end_year
    GROUP BY ALL
)
SELECT misplaced.*, valid.country_key AS valid_country_key
FROM misplaced
LEFT JOIN $valid_versions valid USING (country_name, iso_code, year)
