-- The staged records as typed columns.
SELECT record_id, airport_id, name, city, country, iata, icao, latitude, longitude, altitude,
    timezone, dst, source
FROM cleaned_inputs
WHERE input = 'records'
