-- The null foreign keys of the fact; nulls if it is empty.
SELECT nullif(count(*), 0) - count(date_key) AS null_date_key,
       nullif(count(*), 0) - count(country_key) AS null_country_key,
       nullif(count(*), 0) - count(source_key) AS null_source_key
FROM fact_energy_generation
