-- The lines below a header, with that header and whether they fit it.
WITH lines AS $split_lines
SELECT record.file_name, record.line_no, head.fields AS header,
       [CASE WHEN field NOT IN ('', 'NA', 'NaN', 'nan') THEN field END
        FOR field IN record.fields] AS fields,
       coalesce(trim(record.line_text) <> '' AND len(record.fields) = len(head.fields), false)
           AS well_formed
FROM lines record
JOIN lines head ON head.file_name = record.file_name AND head.line_no = 1
WHERE record.line_no <> 1
