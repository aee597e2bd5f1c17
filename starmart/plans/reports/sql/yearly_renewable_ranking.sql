-- Every country ranked in every year, cut to the top ten.
WITH ranked AS (
    SELECT year,
           row_number() OVER (PARTITION BY year
                              ORDER BY round(electricity_twh, 6) DESC, country_name) AS year_rank,
           country_name, electricity_twh AS renewable_twh
    FROM $annual_summary_build
    WHERE source_group = 'Renewable' AND electricity_twh IS NOT NULL
)
SELECT this.*, earlier.year_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.country_name = this.country_name AND earlier.year = this.year - 1
WHERE this.year_rank <= 10
