-- The raw records as typed columns. Junk becomes null.
WITH shapes AS (
    SELECT '[[:space:]]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[[:space:]]*' AS integer_shape,
        '(?i)[[:space:]]*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|infinity|inf))'
            || '[[:space:]]*' AS float_shape
)
SELECT input, arrival, record_id, msg_partition, msg_offset, key_text,
    raw_id, raw_latitude, raw_longitude, raw_altitude,
    CASE WHEN regexp_full_match(raw_id, integer_shape)
        THEN try_cast(regexp_replace(raw_id, integer_shape, '\10\2') AS INT)::BIGINT
    END AS airport_id,
    raw_name AS name, raw_city AS city, raw_country AS country, raw_iata AS iata, raw_icao AS icao,
    CASE WHEN regexp_full_match(raw_latitude, float_shape)
        THEN try_cast(regexp_replace(raw_latitude, float_shape, '\1') AS FLOAT)::DOUBLE
    END AS latitude,
    CASE WHEN regexp_full_match(raw_longitude, float_shape)
        THEN try_cast(regexp_replace(raw_longitude, float_shape, '\1') AS FLOAT)::DOUBLE
    END AS longitude,
    CASE WHEN regexp_full_match(raw_altitude, integer_shape)
        THEN try_cast(regexp_replace(raw_altitude, integer_shape, '\10\2') AS INT)
    END AS altitude,
    raw_timezone AS timezone, raw_dst AS dst, raw_source AS source
FROM raw_inputs, shapes
