-- The first year at or above 1% per country and source, and how many countries share it.
SELECT country_name, source_code, min(year) AS cohort_year,
       count(*) OVER (PARTITION BY source_code, min(year)) AS cohort_size
FROM $matched_facts
WHERE electricity_share_pct >= 1
GROUP BY country_name, source_code
