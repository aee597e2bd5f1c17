-- The nine sources in key order: five renewables, three fossil fuels and nuclear.
SELECT position::INT AS source_key, code AS source_code,
       upper(code[1]) || replace(code[2:], '_', ' ') AS source_name,
       CASE WHEN position <= 5 THEN 'Renewable' WHEN position <= 8 THEN 'Fossil'
            ELSE 'Low Carbon' END AS source_group
FROM unnest(['solar', 'wind', 'hydro', 'biofuel', 'other_renewable', 'coal', 'gas', 'oil',
             'nuclear']) WITH ORDINALITY AS codes(code, position)
