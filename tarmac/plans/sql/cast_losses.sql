-- What the lenient casts lose of each numeric field of the staged records.
WITH fields AS (
    SELECT unnest(['airport_id', 'altitude', 'latitude', 'longitude']) AS field
), casts AS (
    SELECT record_id, unnest(['airport_id', 'altitude', 'latitude', 'longitude']) AS field,
        unnest([raw_id, raw_altitude, raw_latitude, raw_longitude]) AS text,
        unnest([airport_id::DOUBLE, altitude, latitude, longitude]) AS number
    FROM cleaned_inputs
    WHERE input = 'records'
), losses AS (
    SELECT *, abs(number - try_cast(text AS DOUBLE)) AS loss,
        coalesce(isfinite(loss) AND loss > 0, false) AS is_altered
    FROM casts
)
SELECT field, count(record_id) - count(text) AS missing, count(text) - count(number) AS unreadable,
    count(*) FILTER (is_altered) AS altered, count(number) FILTER (NOT is_altered) AS intact,
    coalesce(max(loss) FILTER (is_altered), 0) AS max_loss
FROM fields LEFT JOIN losses USING (field)
GROUP BY field
