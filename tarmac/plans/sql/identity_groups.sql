-- Stored airports grouped through chains of a shared ICAO code, or name, city and country.
WITH RECURSIVE links AS (
    SELECT a.airport_id, b.airport_id AS other
    FROM comparable_airports a JOIN comparable_airports b USING (icao)
    UNION
    SELECT a.airport_id, b.airport_id
    FROM comparable_airports a JOIN comparable_airports b USING (name, city, country)
), reached(airport_id, group_id) AS (
    SELECT airport_id, airport_id FROM airport_lookup
    UNION
    SELECT other, group_id FROM reached JOIN links USING (airport_id) WHERE group_id < other
)
SELECT airport_id, min(group_id) AS group_id,
    count(*) OVER (PARTITION BY min(group_id)) AS group_size
FROM reached
GROUP BY airport_id
