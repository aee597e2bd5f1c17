-- The control totals of every table. The delivered files stand in for the extract, and the star
-- loaded from them for the stored one.
WITH energy_raw AS $csv_ingest,
dim_date AS $date_dimension,
dim_country AS $country_dimension,
dim_energy_source AS $energy_sources,
fact_energy_generation AS $star_load
SELECT 'stg.energy_raw' AS object_name, count(*) AS row_count, NULL::DOUBLE AS total_twh
FROM energy_raw
UNION ALL SELECT 'stg.energy_standardized', count(*), NULL FROM $staging_load
UNION ALL SELECT 'oltp.country_year_metrics', count(*), NULL FROM $country_year_metrics
UNION ALL SELECT 'oltp.energy_source_observations', count(*), sum(electricity_twh)
          FROM $source_observations
UNION ALL SELECT 'dw.dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dw.dim_country', count(*), NULL FROM dim_country
UNION ALL SELECT 'dw.dim_energy_source', count(*), NULL FROM dim_energy_source
UNION ALL SELECT 'dw.fact_energy_generation', count(*), sum(electricity_twh)
          FROM fact_energy_generation
UNION ALL SELECT 'dw.fact_energy_generation_annual_grouped', count(*), sum(electricity_twh)
          FROM $annual_summary_build
UNION ALL SELECT 'analytics.q1_brazil_renewable_evolution', count(*), sum(electricity_twh)
          FROM $renewable_evolution
UNION ALL SELECT 'analytics.q2_top10_renewable_latest_year', count(*), NULL
          FROM $top_renewable_countries
UNION ALL SELECT 'analytics.q3_generation_by_group_country_latest_year', count(*),
                 sum(electricity_twh)
          FROM $generation_by_group
UNION ALL SELECT 'analytics.q4_solar_threshold_cohort_retention', count(*), NULL
          FROM $solar_cohort_retention
UNION ALL SELECT 'analytics.q5_renewable_share_kpi_country_year', count(*), NULL
          FROM $renewable_share_kpi
UNION ALL SELECT 'analytics.validation_fk_nulls', count(*), NULL FROM $audit_null_keys
UNION ALL SELECT 'analytics.validation_integrity', count(*), NULL FROM $audit_orphans
UNION ALL SELECT 'analytics.validation_generation_by_source', count(*), NULL
          FROM $audit_source_totals
UNION ALL SELECT 'analytics.performance_reference_fact', count(*), sum(electricity_twh)
          FROM $generation_by_group
UNION ALL SELECT 'analytics.performance_reference_aggregated', count(*), sum(electricity_twh)
          FROM $summary_latest_year
