-- Each revision once, with its three surrogate keys, null without a match.
SELECT revisions.*, date_key, country_key, source_key
FROM (SELECT DISTINCT * FROM observation_revisions) revisions
LEFT JOIN dim_date USING (year)
LEFT JOIN dim_energy_source USING (source_code)
LEFT JOIN $valid_versions USING (country_name, iso_code, year)
