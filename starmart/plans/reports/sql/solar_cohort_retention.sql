-- The retained members per cohort and age. The percentage is rounded in whole numbers.
SELECT cohort_year, years_since_threshold, cohort_size,
       count(*) FILTER (retained) AS retained_countries,
       ((20000 * retained_countries + cohort_size) // (2 * cohort_size)) / 100 AS retention_pct
FROM $cohort_trajectories
JOIN $first_crossings USING (country_name, cohort_year)
WHERE source_code = 'solar'
GROUP BY cohort_year, years_since_threshold, cohort_size
