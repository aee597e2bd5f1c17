-- The values that differ between the releases, for the countries in the new one.
WITH newer AS $new_release_by_source,
older AS (SELECT * FROM $accepted_by_source SEMI JOIN newer USING (country_name, iso_code))
SELECT country_name, iso_code, year, source_code,
       CASE WHEN older.electricity_twh IS NULL THEN 'added'
            WHEN newer.electricity_twh IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       older.electricity_twh AS old_twh, newer.electricity_twh AS new_twh
FROM older
FULL JOIN newer USING (country_name, iso_code, year, source_code)
WHERE old_twh IS DISTINCT FROM new_twh
