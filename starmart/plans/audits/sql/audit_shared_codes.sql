-- The pairs that share their code or name, with overlaps found by comparing every two of a code.
WITH pairs AS (
    SELECT country_name, iso_code, min(year) AS first_year, max(year) AS last_year
    FROM $country_rows
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY iso_code) AS names_with_code,
       count(*) OVER (PARTITION BY country_name) AS codes_with_name,
       (SELECT count(*)
        FROM pairs other
        WHERE other.iso_code = this.iso_code AND other.country_name <> this.country_name
          AND other.first_year <= this.last_year AND this.first_year <= other.last_year
       ) AS concurrent_names
FROM pairs this
QUALIFY names_with_code > 1 OR codes_with_name > 1
