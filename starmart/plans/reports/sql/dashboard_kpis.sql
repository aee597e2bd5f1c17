-- The headline numbers of the latest year.
SELECT $latest_fact_year AS latest_year, count(DISTINCT country_name) AS countries,
       sum(electricity_twh) AS total_twh,
       100 * coalesce(sum(electricity_twh) FILTER (source_group = 'Renewable'), 0)
           / nullif(total_twh, 0) AS renewable_share,
       (SELECT renewable_share_pct FROM $latest_renewable_share) AS focus_renewable_share_pct
FROM $generation_by_group
