-- The countries with values in each year, against those of the year before.
WITH reporting AS (
    SELECT country_name, year, sum(electricity_twh) AS twh FROM $generation_series GROUP BY ALL
),
expected AS (SELECT country_name, year + 1 AS year, twh AS earlier_twh FROM reporting)
SELECT year, count(twh) AS countries, count(*) - count(earlier_twh) AS started,
       count(*) - count(twh) AS stopped,
       100 * coalesce(sum(earlier_twh) FILTER (twh IS NOT NULL), 0) / nullif(sum(earlier_twh), 0)
           AS coverage_pct
FROM reporting
FULL JOIN expected USING (country_name, year)
GROUP BY year
HAVING countries > 0
