-- For every name, code and year that some version holds, the greatest such key.
SELECT country_name, iso_code, year, max(country_key) AS country_key
FROM (SELECT *, unnest(range(start_year, end_year + 1))::INT AS year FROM dim_country)
GROUP BY ALL
