-- The rule that each failing field of each correction breaks.
WITH described AS (
    SELECT *, CASE WHEN field IN ('name', 'city', 'country', 'source') THEN 255
        WHEN field IN ('timezone', 'database_timezone_type') THEN 50
        WHEN field IN ('iata', 'icao', 'dst') THEN 10
    END AS width
    FROM correction_members
), documents AS (
    SELECT correction_id, coalesce(try(json_type(record_json)) = 'OBJECT', false) AS is_object
    FROM airport_corrections
)
SELECT correction_id, field,
    CASE WHEN width IS NULL AND field NOT IN ('airport_id', 'altitude', 'latitude', 'longitude')
            THEN 'unknown'
        WHEN json_type = 'NULL' THEN 'null'
        WHEN field IN ('airport_id', 'altitude')
            AND (json_type NOT LIKE '%BIGINT' OR try_cast(text AS INT) IS NULL) THEN 'type'
        WHEN field IN ('latitude', 'longitude')
            AND json_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type'
        WHEN width IS NOT NULL AND json_type <> 'VARCHAR' THEN 'type'
        WHEN field = 'name' AND text = '' THEN 'empty'
        WHEN contains(text, chr(0)) OR length(rtrim(text, ' ')) > width THEN 'width'
    END AS rule
FROM described
WHERE rule IS NOT NULL
UNION ALL
SELECT correction_id, '', 'malformed' FROM documents WHERE NOT is_object
UNION ALL
SELECT correction_id, field, 'required'
FROM (SELECT correction_id, unnest(['airport_id', 'name']) AS field FROM documents WHERE is_object)
    ANTI JOIN correction_members USING (correction_id, field)
