-- The typed rows that have a name and a year.
SELECT * FROM $typed_extract WHERE country_name IS NOT NULL AND year IS NOT NULL
