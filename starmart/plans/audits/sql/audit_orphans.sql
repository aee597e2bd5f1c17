-- The number of orphans per dimension.
SELECT unnest(['fact_to_dim_date', 'fact_to_dim_country', 'fact_to_dim_energy_source'])
           AS relationship_name,
       unnest([count(*) FILTER (no_date), count(*) FILTER (no_country),
               count(*) FILTER (no_source)])
           AS orphan_rows
FROM $orphan_rows
