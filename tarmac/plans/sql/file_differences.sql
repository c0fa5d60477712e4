-- Per airport, how the CSV files' last accepted record compares with the stored row.
WITH loaded AS (
    SELECT * FROM last_inputs WHERE input = 'files'
), compared AS (
    SELECT airport_id, s.airport_id AS stored_id, f.airport_id AS loaded_id, concat_ws(',',
        CASE WHEN s.altitude IS DISTINCT FROM f.altitude THEN 'altitude' END,
        CASE WHEN s.city IS DISTINCT FROM f.city THEN 'city' END,
        CASE WHEN s.country IS DISTINCT FROM f.country THEN 'country' END,
        CASE WHEN s.database_timezone_type IS DISTINCT FROM f.database_timezone_type
            THEN 'database_timezone_type' END,
        CASE WHEN s.dst IS DISTINCT FROM f.dst THEN 'dst' END,
        CASE WHEN s.iata IS DISTINCT FROM f.iata THEN 'iata' END,
        CASE WHEN s.icao IS DISTINCT FROM f.icao THEN 'icao' END,
        CASE WHEN s.latitude IS DISTINCT FROM f.latitude THEN 'latitude' END,
        CASE WHEN s.longitude IS DISTINCT FROM f.longitude THEN 'longitude' END,
        CASE WHEN s.name IS DISTINCT FROM f.name THEN 'name' END,
        CASE WHEN s.source IS DISTINCT FROM f.source THEN 'source' END,
        CASE WHEN s.timezone IS DISTINCT FROM f.timezone THEN 'timezone' END
    ) AS changes
    FROM airport_lookup s FULL JOIN loaded f USING (airport_id)
)
SELECT airport_id,
    CASE WHEN stored_id IS NULL THEN 'only_in_files'
        WHEN loaded_id IS NULL THEN 'only_in_table'
        WHEN changes = '' THEN 'same'
        ELSE 'different'
    END AS status,
    CASE WHEN status = 'different' THEN changes ELSE '' END AS changed_columns
FROM compared
