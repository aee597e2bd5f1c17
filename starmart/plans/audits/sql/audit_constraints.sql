-- The thirteen declared constraints, each with the rows that break it.
WITH group_sizes(table_name, constraint_type, column_names, sizes) AS (VALUES
    ('fact_energy_generation', 'primary_key', 'date_key,country_key,source_key', ARRAY(
        SELECT count(*) FROM fact_energy_generation
        WHERE date_key IS NOT NULL AND country_key IS NOT NULL AND source_key IS NOT NULL
        GROUP BY date_key, country_key, source_key HAVING count(*) > 1)),
    ('dim_date', 'primary_key', 'date_key', ARRAY(
        SELECT count(*) FROM dim_date GROUP BY date_key HAVING count(date_key) > 1)),
    ('dim_date', 'unique', 'year', ARRAY(
        SELECT count(*) FROM dim_date GROUP BY year HAVING count(year) > 1)),
    ('dim_country', 'primary_key', 'country_key', ARRAY(
        SELECT count(*) FROM dim_country GROUP BY country_key HAVING count(country_key) > 1)),
    ('dim_energy_source', 'primary_key', 'source_key', ARRAY(
        SELECT count(*) FROM dim_energy_source GROUP BY source_key HAVING count(source_key) > 1)),
    ('dim_energy_source', 'unique', 'source_code', ARRAY(
        SELECT count(*) FROM dim_energy_source GROUP BY source_code HAVING count(source_code) > 1))
),
null_counts(table_name, column_names, violating_rows) AS (
    SELECT 'fact_energy_generation',
           unnest(['date_key', 'country_key', 'source_key', 'created_at']),
           count(*) - unnest([count(date_key), count(country_key), count(source_key),
                              count(created_at)])
    FROM fact_energy_generation
    UNION ALL
    SELECT 'dim_date', '*', count(*) - (SELECT count(*) FROM dim_date WHERE COLUMNS(*) IS NOT NULL)
    FROM dim_date
    UNION ALL
    SELECT 'dim_country', '*',
           count(*) - (SELECT count(*) FROM dim_country WHERE COLUMNS(*) IS NOT NULL)
    FROM dim_country
    UNION ALL
    SELECT 'dim_energy_source', '*',
           count(*) - (SELECT count(*) FROM dim_energy_source WHERE COLUMNS(*) IS NOT NULL)
    FROM dim_energy_source
)
SELECT table_name, constraint_type, column_names,
       coalesce(list_sum(sizes), 0)::BIGINT AS violating_rows, len(sizes) AS repeated_keys
FROM group_sizes
UNION ALL
SELECT table_name, 'not_null', column_names, violating_rows, NULL FROM null_counts
