-- The focus country's renewable share in the fact's latest year.
SELECT *
FROM $renewable_share_kpi
SEMI JOIN $latest_fact_year USING (year)
WHERE country_name = 'Brazil'
