-- The rows of every layer that the extract loads.
SELECT *
FROM (VALUES
    ('stg.energy_raw', (SELECT count(*) FROM energy_raw)),
    ('stg.energy_standardized', (SELECT count(*) FROM $staging_load)),
    ('oltp.country_year_metrics', (SELECT count(*) FROM $country_year_metrics)),
    ('oltp.energy_source_observations', (SELECT count(*) FROM $source_observations)),
    ('dw.dim_date', (SELECT count(*) FROM $date_dimension)),
    ('dw.dim_country', (SELECT count(*) FROM $country_dimension)),
    ('dw.dim_energy_source', (SELECT count(*) FROM $energy_sources)),
    ('dw.fact_energy_generation', (SELECT count(*) FROM $star_load))
) AS layers(object_name, row_count)
