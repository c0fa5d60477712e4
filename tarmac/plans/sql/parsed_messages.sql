-- Every message once, as raw text fields.
SELECT msg_partition, msg_offset, decode(msg_key, 'replace') AS key_text,
    max(text) FILTER (member_name = 'Airport ID') AS raw_id,
    max(text) FILTER (member_name = 'Name') AS raw_name,
    max(text) FILTER (member_name = 'City') AS raw_city,
    max(text) FILTER (member_name = 'Country') AS raw_country,
    max(text) FILTER (member_name = 'IATA') AS raw_iata,
    max(text) FILTER (member_name = 'ICAO') AS raw_icao,
    max(text) FILTER (member_name = 'Latitude') AS raw_latitude,
    max(text) FILTER (member_name = 'Longitude') AS raw_longitude,
    max(text) FILTER (member_name = 'Altitude') AS raw_altitude,
    max(text) FILTER (member_name = 'Timezone') AS raw_timezone,
    max(text) FILTER (member_name = 'DST') AS raw_dst,
    max(text) FILTER (member_name = 'Database Timezone') AS raw_database_timezone,
    max(text) FILTER (member_name = 'Type') AS raw_type,
    max(text) FILTER (member_name = 'Source') AS raw_source
FROM distinct_messages LEFT JOIN message_members USING (msg_partition, msg_offset)
GROUP BY ALL
