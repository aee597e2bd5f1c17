-- Per headed file: its records, the malformed ones, and the difference from the expected header.
WITH expected AS (
    SELECT list(column_name) AS names
    FROM (DESCRIBE SELECT * EXCLUDE (file_name) FROM $csv_ingest)
),
headers AS (
    SELECT file_name, coalesce(fields, []) AS given, (SELECT names FROM expected) AS wanted
    FROM $split_lines
    WHERE line_no = 1
)
SELECT file_name,
       count(line_no) AS records,
       count(*) FILTER (NOT well_formed) AS malformed_records,
       min(line_no) FILTER (NOT well_formed) AS first_malformed_line,
       coalesce(array_to_string(list_sort(
           [name FOR name IN wanted IF NOT list_contains(given, name)]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN given IF NOT list_contains(wanted, name)])), ','), '')
           AS extra_columns
FROM headers
LEFT JOIN $delivered_records USING (file_name)
GROUP BY file_name, given, wanted
