-- The conforming rows are loaded. All rows are then accepted only if that is the same set.
WITH judged AS (
    SELECT electricity_twh,
           date_key IS NOT NULL AND country_key IS NOT NULL AND source_key IS NOT NULL
           AND created_at IS NOT NULL
           AND count(*) OVER (PARTITION BY date_key, country_key, source_key) = 1 AS conforms
    FROM fact_energy_generation
),
totals AS (
    SELECT count(*) AS all_rows, count(*) FILTER (conforms) AS stored_rows,
           sum(electricity_twh) FILTER (conforms) AS stored_twh
    FROM judged
)
SELECT 1 AS attempt, stored_rows AS offered_rows, 0::BIGINT AS violating_rows, true AS accepted,
       stored_rows, stored_twh
FROM totals
UNION ALL
SELECT 2, all_rows, all_rows - stored_rows, all_rows = stored_rows, stored_rows, stored_twh
FROM totals
