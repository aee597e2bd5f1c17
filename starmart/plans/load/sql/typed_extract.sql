-- Every extract row with typed columns. Only finite decimal text is a number.
WITH numbers AS (
    SELECT country, iso_code,
           CASE WHEN regexp_full_match(
                    COLUMNS('^(?:year|population|gdp|.*_electricity|.*_share_elec)\z'),
                    '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN nullif(nullif(try_cast(
                    COLUMNS('^(?:year|population|gdp|.*_electricity|.*_share_elec)\z') AS DOUBLE),
                    'inf'), '-inf')
           END AS "\0"
    FROM energy_raw
)
SELECT CASE WHEN country NOT IN ('', 'NA', 'NaN', 'nan') THEN country END AS country_name,
       CASE WHEN iso_code NOT IN ('', 'NA', 'NaN', 'nan') THEN iso_code END AS iso_code,
       CASE WHEN year BETWEEN 1 AND 9999 AND year = trunc(year) THEN year::INT END AS year,
       * EXCLUDE (country, iso_code, year)
FROM numbers
