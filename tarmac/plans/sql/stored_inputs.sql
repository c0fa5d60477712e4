-- The accepted records, in the stored shape.
SELECT airport_id, left(name, 255) AS name, left(city, 255) AS city, left(country, 255) AS country,
    left(iata, 10) AS iata, left(icao, 10) AS icao, latitude, longitude, altitude,
    left(timezone, 50) AS timezone, left(dst, 10) AS dst, NULL::VARCHAR AS database_timezone_type,
    left(source, 255) AS source, input, arrival
FROM checked_inputs
WHERE len(errors) = 0
