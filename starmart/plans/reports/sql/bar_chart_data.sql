-- The top ten in ascending order, scaled to the largest.
SELECT (row_number() OVER (ORDER BY round(renewable_twh, 6), country_name))::INT AS bar_position, *,
       renewable_twh / greatest(max(renewable_twh) OVER (), 1) AS width_fraction
FROM $top_renewable_countries
WHERE renewable_twh IS NOT NULL
