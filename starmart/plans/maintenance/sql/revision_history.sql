-- The moments at which a figure's value changes, each lasting until the next.
WITH moments AS (
    SELECT DISTINCT ON (country_name, iso_code, year, source_code, revised_at) *
    FROM $complete_revisions
    ORDER BY revision_id DESC
),
changes AS (
    SELECT *
    FROM moments
    QUALIFY [electricity_twh] IS DISTINCT FROM lag([electricity_twh]) OVER (
        PARTITION BY country_name, iso_code, year, source_code ORDER BY revised_at)
)
SELECT country_name, iso_code, year, source_code, row_number() OVER in_time AS version_number,
       electricity_twh, revised_at AS valid_from, lead(revised_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY country_name, iso_code, year, source_code ORDER BY revised_at)
