-- The winning revision of every fact key that some revision resolves to.
SELECT DISTINCT ON (date_key, country_key, source_key) *
FROM $keyed_revisions
WHERE date_key IS NOT NULL AND country_key IS NOT NULL AND source_key IS NOT NULL
ORDER BY revised_at DESC, revision_id DESC
