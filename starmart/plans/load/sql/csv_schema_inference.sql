-- The narrowest type that holds every value of each file's columns.
WITH declared AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_position,
           unnest(fields) AS column_name
    FROM $split_lines
    WHERE line_no = 1
),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS cell
    FROM $delivered_records
    WHERE well_formed
)
SELECT file_name, declared.column_position, column_name,
       CASE
           WHEN bool_and(regexp_full_match(cell, '[\s\v]*[+-]?\d{1,18}[\s\v]*')) THEN 'BIGINT'
           WHEN bool_and(
               regexp_full_match(cell, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
               AND isfinite(try_cast(cell AS DOUBLE))
           ) THEN 'DOUBLE'
           ELSE 'STRING'
       END AS inferred_type,
       count(cell) AS value_count
FROM declared
LEFT JOIN cells USING (file_name, column_position)
GROUP BY ALL
