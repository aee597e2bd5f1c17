-- The greatest calendar year that any fact row refers to.
SELECT max(year) AS year FROM dim_date SEMI JOIN fact_energy_generation USING (date_key)
