-- The revisions that name a figure in full.
SELECT *
FROM observation_revisions
WHERE country_name IS NOT NULL AND iso_code IS NOT NULL AND year IS NOT NULL
  AND source_code IS NOT NULL
