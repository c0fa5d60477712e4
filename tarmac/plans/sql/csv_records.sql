-- The CSV records as raw text fields.
SELECT file_id, row_no,
    max(text) FILTER (header_name = 'Airport ID') AS raw_id,
    max(text) FILTER (header_name = 'Name') AS raw_name,
    max(text) FILTER (header_name = 'City') AS raw_city,
    max(text) FILTER (header_name = 'Country') AS raw_country,
    max(text) FILTER (header_name = 'IATA') AS raw_iata,
    max(text) FILTER (header_name = 'ICAO') AS raw_icao,
    max(text) FILTER (header_name = 'Latitude') AS raw_latitude,
    max(text) FILTER (header_name = 'Longitude') AS raw_longitude,
    max(text) FILTER (header_name = 'Altitude') AS raw_altitude,
    max(text) FILTER (header_name = 'Timezone') AS raw_timezone,
    max(text) FILTER (header_name = 'DST') AS raw_dst,
    max(text) FILTER (header_name = 'Database Timezone') AS raw_database_timezone,
    max(text) FILTER (header_name = 'Type') AS raw_type,
    max(text) FILTER (header_name = 'Source') AS raw_source
FROM csv_cells
GROUP BY ALL
