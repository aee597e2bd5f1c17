-- Each numeric column as text, beside the same column once it is typed.
WITH names AS (
    SELECT column_name
    FROM (DESCRIBE SELECT * EXCLUDE (country_name, iso_code) FROM $typed_extract)
),
texts AS (
    SELECT column_name, count(*) FILTER (cell NOT IN ('', 'NA', 'NaN', 'nan')) AS given
    FROM (UNPIVOT energy_raw ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY ALL
),
numbers AS (
    SELECT column_name, count(*) AS readable, count(*) FILTER (cell < 0) AS negative,
           min(cell) AS min_value, max(cell) AS max_value
    FROM (UNPIVOT $typed_extract ON COLUMNS(* EXCLUDE (country_name, iso_code))
          INTO NAME column_name VALUE cell)
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM energy_raw) - coalesce(given, 0) AS missing_values,
       coalesce(readable, 0) AS readable_values,
       coalesce(given, 0) - readable_values AS unreadable_values,
       coalesce(negative, 0) AS negative_values, min_value, max_value
FROM names
LEFT JOIN texts USING (column_name)
LEFT JOIN numbers USING (column_name)
