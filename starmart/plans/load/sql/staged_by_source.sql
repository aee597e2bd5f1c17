-- Every staged row nine times, once with each source's value and share.
WITH lists AS (
    SELECT country_name, iso_code, year, population, gdp,
           [solar_electricity, wind_electricity, hydro_electricity, biofuel_electricity,
            other_renewable_electricity, coal_electricity, gas_electricity, oil_electricity,
            nuclear_electricity] AS amounts,
           [solar_share_elec, wind_share_elec, hydro_share_elec, biofuel_share_elec,
            other_renewables_share_elec, coal_share_elec, gas_share_elec, oil_share_elec,
            nuclear_share_elec] AS shares,
           unnest(range(1, 10)) AS source_key
    FROM $staging_load
)
SELECT country_name, iso_code, year, source_code, source_name,
       amounts[source_key] AS electricity_twh, shares[source_key] AS electricity_share_pct,
       population, gdp
FROM lists
JOIN $energy_sources USING (source_key)
