-- The focus country's grid, with the sources in display order.
SELECT year, source_name,
       list_position(['Hydro', 'Wind', 'Solar', 'Biofuel', 'Other renewable', 'Nuclear', 'Gas',
                      'Coal', 'Oil'], source_name) AS source_order,
       electricity_share_pct, intensity
FROM $country_share_matrices
WHERE country_name = 'Brazil' AND source_order IS NOT NULL
