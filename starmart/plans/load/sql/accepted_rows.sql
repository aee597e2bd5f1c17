-- The country-years that come down to a single row once identical rows count as one.
SELECT *
FROM (SELECT DISTINCT * FROM $country_rows)
QUALIFY count(*) OVER (PARTITION BY country_name, iso_code, year) = 1
