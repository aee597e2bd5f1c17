-- Each country's solar shares from its cohort year on.
SELECT country_name, year, cohort_year, year - cohort_year AS years_since_threshold,
       solar_share_pct, solar_share_pct >= 1 AS retained
FROM $solar_shares
JOIN $first_crossings USING (country_name)
WHERE source_code = 'solar' AND year >= cohort_year
