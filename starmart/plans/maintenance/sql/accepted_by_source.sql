-- Each accepted country-year nine times, once per source, with or without figures.
SELECT DISTINCT *
FROM $staged_by_source
SEMI JOIN $accepted_rows USING (country_name, iso_code, year)
