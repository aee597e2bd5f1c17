-- Every code reachable from each code through shared names, and the least name found among them.
WITH RECURSIVE pairs AS (SELECT DISTINCT country_name, iso_code FROM $country_rows),
links AS (
    SELECT DISTINCT here.iso_code AS code, there.iso_code AS linked
    FROM pairs here
    JOIN pairs there USING (country_name)
),
reachable AS (
    SELECT code, linked FROM links
    UNION
    SELECT reachable.code, links.linked FROM reachable JOIN links ON links.code = reachable.linked
),
named AS (
    SELECT code AS iso_code, min(country_name) AS group_name
    FROM reachable
    JOIN pairs ON pairs.iso_code = linked
    GROUP BY code
)
SELECT country_name, iso_code, group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM pairs
JOIN named USING (iso_code)
