-- Every accepted message once, with the values that would be stored.
SELECT msg_partition, msg_offset, msg_time, airport_id, name, city, country, iata, icao, latitude,
    longitude, altitude, timezone, dst, source
FROM message_updates
