-- Airports whose winning message was sent before their newest.
WITH updates AS (
    SELECT *,
        (name, city, country, iata, icao, latitude, longitude, altitude, timezone, dst, source)
            AS content
    FROM clean_update_log
), ends AS (
    SELECT airport_id, last(msg_time ORDER BY msg_partition, msg_offset) AS winner_time,
        max(msg_time) AS newest_time,
        last(content ORDER BY msg_partition, msg_offset)
            <> last(content ORDER BY msg_time, msg_partition, msg_offset) AS values_differ
    FROM updates
    GROUP BY airport_id
)
SELECT airport_id, winner_time, newest_time, count(*) AS newer_messages, values_differ
FROM ends JOIN updates USING (airport_id)
WHERE msg_time > winner_time
GROUP BY ALL
