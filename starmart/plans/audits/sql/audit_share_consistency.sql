-- The reported shares that are more than five points from the computed ones.
WITH figures AS (
    SELECT country_name, iso_code, year, source_code, avg(electricity_share_pct) AS reported_pct,
           sum(electricity_twh) AS twh,
           sum(sum(electricity_twh)) OVER (PARTITION BY country_name, iso_code, year) AS total
    FROM $matched_facts
    WHERE electricity_twh IS NOT NULL
    GROUP BY country_name, iso_code, year, source_code
)
SELECT country_name, iso_code, year, source_code, reported_pct, 100 * twh / total AS computed_pct
FROM figures
WHERE total > 0 AND round(abs(reported_pct - computed_pct), 6) > 5
