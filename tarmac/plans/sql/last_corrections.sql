-- Per airport, its last valid correction in the stored shape, with the time it was written.
SELECT
    (max(text) FILTER (field = 'airport_id'))::BIGINT AS airport_id,
    left(max(text) FILTER (field = 'name'), 255) AS name,
    left(max(text) FILTER (field = 'city'), 255) AS city,
    left(max(text) FILTER (field = 'country'), 255) AS country,
    left(max(text) FILTER (field = 'iata'), 10) AS iata,
    left(max(text) FILTER (field = 'icao'), 10) AS icao,
    (max(text) FILTER (field = 'latitude'))::DOUBLE AS latitude,
    (max(text) FILTER (field = 'longitude'))::DOUBLE AS longitude,
    (max(text) FILTER (field = 'altitude'))::INT AS altitude,
    left(max(text) FILTER (field = 'timezone'), 50) AS timezone,
    left(max(text) FILTER (field = 'dst'), 10) AS dst,
    left(max(text) FILTER (field = 'database_timezone_type'), 50) AS database_timezone_type,
    left(max(text) FILTER (field = 'source'), 255) AS source,
    submitted_at
FROM airport_corrections
    JOIN correction_members USING (correction_id)
    ANTI JOIN correction_errors USING (correction_id)
GROUP BY correction_id, submitted_at
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY correction_id DESC) = 1
