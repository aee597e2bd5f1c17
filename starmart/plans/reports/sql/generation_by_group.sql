-- The breakdown for the fact's latest year.
SELECT * FROM $annual_summary_build SEMI JOIN $latest_fact_year USING (year)
