-- Generation by country and year with one column per source.
SELECT country_name, year,
       sum(electricity_twh) FILTER (source_code = 'solar') AS solar_twh,
       sum(electricity_twh) FILTER (source_code = 'wind') AS wind_twh,
       sum(electricity_twh) FILTER (source_code = 'hydro') AS hydro_twh,
       sum(electricity_twh) FILTER (source_code = 'biofuel') AS biofuel_twh,
       sum(electricity_twh) FILTER (source_code = 'other_renewable') AS other_renewable_twh,
       sum(electricity_twh) FILTER (source_code = 'coal') AS coal_twh,
       sum(electricity_twh) FILTER (source_code = 'gas') AS gas_twh,
       sum(electricity_twh) FILTER (source_code = 'oil') AS oil_twh,
       sum(electricity_twh) FILTER (source_code = 'nuclear') AS nuclear_twh
FROM $matched_facts
GROUP BY ALL
