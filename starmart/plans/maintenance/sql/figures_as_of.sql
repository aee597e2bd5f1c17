-- The standing figures among the revisions received before each cutoff.
WITH winners AS (
    SELECT DISTINCT ON (known_on, country_name, iso_code, year, source_code) *
    FROM $complete_revisions
    JOIN unnest(['2026-04-01', '2026-07-01', '2026-10-01']::DATE[]) AS cutoffs(known_on)
      ON received_at < known_on
    ORDER BY revised_at DESC, revision_id DESC
)
SELECT known_on, year, source_code, count(*) AS figures, sum(electricity_twh) AS electricity_twh
FROM winners
WHERE electricity_twh IS NOT NULL
GROUP BY ALL
