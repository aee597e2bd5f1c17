-- The country-years with several rows, and the columns in which those differ.
WITH repeated AS (
    SELECT *
    FROM $country_rows
    QUALIFY count(*) OVER (PARTITION BY country_name, iso_code, year) > 1
),
counts AS (
    SELECT country_name, iso_code, year, count(*) AS row_count,
           count(DISTINCT repeated) AS distinct_rows
    FROM repeated
    GROUP BY ALL
),
differing AS (
    SELECT country_name, iso_code, year, column_name
    FROM repeated
    UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (COLUMNS(* EXCLUDE (country_name, iso_code, year))))
    GROUP BY ALL
    HAVING count(DISTINCT [cell]) > 1
)
SELECT country_name, iso_code, year, row_count, distinct_rows,
       coalesce(string_agg(column_name, ',' ORDER BY column_name), '') AS differing_columns,
       if(distinct_rows = 1, 'merged', 'quarantined') AS resolution
FROM counts
LEFT JOIN differing USING (country_name, iso_code, year)
GROUP BY ALL
