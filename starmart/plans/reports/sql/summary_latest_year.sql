-- The breakdown for the summary's own latest year.
SELECT * FROM $annual_summary_build QUALIFY year = max(year) OVER ()
