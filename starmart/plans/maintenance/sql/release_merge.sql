-- The new release, and the country-years of the old one that it doesn't restate.
WITH newer AS $new_release_by_source,
merged AS (
    SELECT *, 'new' AS origin FROM newer
    UNION ALL
    SELECT *, 'old' FROM $accepted_by_source ANTI JOIN newer USING (country_name, iso_code, year)
)
SELECT * FROM merged WHERE coalesce(electricity_twh, electricity_share_pct) IS NOT NULL
