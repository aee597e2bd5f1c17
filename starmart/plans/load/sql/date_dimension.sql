-- Every year from the extract's first through its last or 2027, the default current year.
WITH years AS (
    SELECT unnest(range(min(year), greatest(max(year), 2027) + 1))::INT AS year, max(year) AS newest
    FROM $country_rows
)
SELECT strftime(make_date(year, 1, 1), '%Y%m%d')::INT AS date_key, year, year - year % 10 AS decade,
       make_date(year, 1, 1) AS year_start_date, year = 2027 AS is_current_year,
       year = newest AS is_latest_dataset_year
FROM years
