-- The accepted messages that differ from their airport's previous one in the same partition.
SELECT sent.msg_partition, sent.msg_offset, sent.airport_id,
    CASE WHEN previous IS NOT NULL THEN concat_ws(',',
        CASE WHEN sent.altitude IS DISTINCT FROM previous.altitude THEN 'altitude' END,
        CASE WHEN sent.city IS DISTINCT FROM previous.city THEN 'city' END,
        CASE WHEN sent.country IS DISTINCT FROM previous.country THEN 'country' END,
        CASE WHEN sent.dst IS DISTINCT FROM previous.dst THEN 'dst' END,
        CASE WHEN sent.iata IS DISTINCT FROM previous.iata THEN 'iata' END,
        CASE WHEN sent.icao IS DISTINCT FROM previous.icao THEN 'icao' END,
        CASE WHEN sent.latitude IS DISTINCT FROM previous.latitude THEN 'latitude' END,
        CASE WHEN sent.longitude IS DISTINCT FROM previous.longitude THEN 'longitude' END,
        CASE WHEN sent.name IS DISTINCT FROM previous.name THEN 'name' END,
        CASE WHEN sent.source IS DISTINCT FROM previous.source THEN 'source' END,
        CASE WHEN sent.timezone IS DISTINCT FROM previous.timezone THEN 'timezone' END
    ) END AS changed_columns
FROM (
    SELECT sent,
        lag(sent) OVER (PARTITION BY msg_partition, airport_id ORDER BY msg_offset) AS previous
    FROM clean_update_log sent
)
WHERE changed_columns IS DISTINCT FROM ''
