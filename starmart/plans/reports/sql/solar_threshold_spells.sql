-- A spell starts in a passing year that follows none, and ends in the first that precedes none.
WITH reports AS $solar_shares,
passing AS (SELECT country_name, year FROM reports WHERE solar_share_pct >= 1),
starts AS (SELECT * FROM passing EXCEPT SELECT country_name, year + 1 FROM passing),
ends AS (SELECT * FROM passing EXCEPT SELECT country_name, year - 1 FROM passing),
spells AS (
    SELECT country_name, starts.year AS start_year, min(ends.year) AS end_year
    FROM starts
    JOIN ends USING (country_name)
    WHERE ends.year >= starts.year
    GROUP BY ALL
)
SELECT country_name,
       (row_number() OVER (PARTITION BY country_name ORDER BY start_year))::INT AS spell_number,
       start_year, end_year,
       CASE WHEN bool_or(year = end_year + 1) THEN 'fell_below'
            WHEN bool_or(year > end_year) THEN 'gap' ELSE 'open' END AS ended_by
FROM spells
JOIN reports USING (country_name)
GROUP BY country_name, start_year, end_year
