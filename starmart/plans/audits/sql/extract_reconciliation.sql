-- Each source's staged total, split by what became of its rows.
WITH accepted AS (SELECT country_name, iso_code, year, true AS is_accepted FROM $accepted_rows),
judged AS (
    SELECT source_code, electricity_twh,
           CASE
               WHEN length(iso_code) IS DISTINCT FROM 3 THEN 'non_country'
               WHEN is_accepted IS NULL THEN 'quarantined'
               WHEN row_number() OVER (PARTITION BY country_name, iso_code, year, source_code) > 1
                   THEN 'repeated'
           END AS fate
    FROM $staged_by_source
    LEFT JOIN accepted USING (country_name, iso_code, year)
),
loaded AS (SELECT source_key, sum(electricity_twh) AS twh FROM $star_load GROUP BY ALL)
SELECT source_code, coalesce(sum(electricity_twh), 0) AS staged_twh,
       coalesce(sum(electricity_twh) FILTER (fate = 'non_country'), 0) AS non_country_twh,
       coalesce(sum(electricity_twh) FILTER (fate = 'quarantined'), 0) AS quarantined_twh,
       coalesce(sum(electricity_twh) FILTER (fate = 'repeated'), 0) AS repeated_twh,
       coalesce(any_value(loaded.twh), 0) AS loaded_twh
FROM $energy_sources
LEFT JOIN judged USING (source_code)
LEFT JOIN loaded USING (source_key)
GROUP BY ALL
