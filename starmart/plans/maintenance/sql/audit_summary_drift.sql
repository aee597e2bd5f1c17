-- The keys on which the summaries before and after the corrections disagree.
SELECT year, country_name, source_group,
       CASE WHEN detail.year IS NULL THEN 'summary_only'
            WHEN stale.year IS NULL THEN 'detail_only'
            WHEN abs(stale.electricity_twh - detail.electricity_twh) > 1e-6
              OR (stale.electricity_twh IS NULL) <> (detail.electricity_twh IS NULL) THEN 'differs'
       END AS status,
       stale.electricity_twh AS summary_twh, detail.electricity_twh AS detail_twh
FROM $annual_summary_build stale
FULL JOIN $summary_incremental_refresh detail USING (year, country_name, source_group)
WHERE status IS NOT NULL
