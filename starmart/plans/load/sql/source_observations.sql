-- One row per country row and source that has a value or a share.
SELECT *
FROM $staged_by_source
WHERE length(iso_code) = 3 AND coalesce(electricity_twh, electricity_share_pct) IS NOT NULL
