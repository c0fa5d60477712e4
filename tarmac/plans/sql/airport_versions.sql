-- Every version of every airport in the log.
WITH starts AS (
    SELECT *,
        (name, city, country, iata, icao, latitude, longitude, altitude, timezone, dst, source)
            AS content
    FROM clean_update_log
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY airport_id ORDER BY msg_partition, msg_offset)
)
SELECT airport_id, row_number() OVER by_position AS version_no, name, city, country, iata, icao,
    latitude, longitude, altitude, timezone, dst, source, msg_partition, msg_offset,
    msg_time AS valid_from, lead(msg_time) OVER by_position AS valid_to
FROM starts
WINDOW by_position AS (PARTITION BY airport_id ORDER BY msg_partition, msg_offset)
