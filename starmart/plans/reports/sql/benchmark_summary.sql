-- The timed runs of each variant, against the session's baseline.
WITH variants AS (
    SELECT benchmark_id, query_name, count(*) AS runs, min(elapsed_ms) AS best_ms,
           avg(elapsed_ms) AS avg_ms, last(rows_returned ORDER BY run_no, run_id) AS rows_returned
    FROM (SELECT DISTINCT ON (run_id) * FROM query_runs)
    WHERE run_no > 0 AND elapsed_ms IS NOT NULL
    GROUP BY benchmark_id, query_name
)
SELECT *,
       CASE WHEN avg_ms > 0 THEN
           max(avg_ms) FILTER (query_name = 'fact_original') OVER (PARTITION BY benchmark_id)
               / avg_ms
       END AS speedup
FROM variants
