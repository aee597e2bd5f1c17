-- The staged rows without regional totals.
SELECT * FROM $staging_load WHERE length(iso_code) = 3
