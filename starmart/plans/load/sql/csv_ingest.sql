-- The well-formed records, with each column taken from its place in the file's own header.
SELECT file_name,
       fields[list_position(header, 'country')] AS country,
       fields[list_position(header, 'iso_code')] AS iso_code,
       fields[list_position(header, 'year')] AS year,
       fields[list_position(header, 'population')] AS population,
       fields[list_position(header, 'gdp')] AS gdp,
       fields[list_position(header, 'solar_electricity')] AS solar_electricity,
       fields[list_position(header, 'solar_share_elec')] AS solar_share_elec,
       fields[list_position(header, 'wind_electricity')] AS wind_electricity,
       fields[list_position(header, 'wind_share_elec')] AS wind_share_elec,
       fields[list_position(header, 'hydro_electricity')] AS hydro_electricity,
       fields[list_position(header, 'hydro_share_elec')] AS hydro_share_elec,
       fields[list_position(header, 'biofuel_electricity')] AS biofuel_electricity,
       fields[list_position(header, 'biofuel_share_elec')] AS biofuel_share_elec,
       fields[list_position(header, 'other_renewable_electricity')] AS other_renewable_electricity,
       fields[list_position(header, 'other_renewables_share_elec')] AS other_renewables_share_elec,
       fields[list_position(header, 'coal_electricity')] AS coal_electricity,
       fields[list_position(header, 'coal_share_elec')] AS coal_share_elec,
       fields[list_position(header, 'gas_electricity')] AS gas_electricity,
       fields[list_position(header, 'gas_share_elec')] AS gas_share_elec,
       fields[list_position(header, 'oil_electricity')] AS oil_electricity,
       fields[list_position(header, 'oil_share_elec')] AS oil_share_elec,
       fields[list_position(header, 'nuclear_electricity')] AS nuclear_electricity,
       fields[list_position(header, 'nuclear_share_elec')] AS nuclear_share_elec
FROM $delivered_records
WHERE well_formed
