-- Stored airports grouped through chains of usable positions at most 500 metres apart.
WITH RECURSIVE links AS (
    SELECT a.airport_id, b.airport_id AS other
    FROM stored_positions a JOIN stored_positions b
        ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) <= 500
), reached(airport_id, group_id) AS (
    SELECT airport_id, airport_id FROM airport_lookup
    UNION
    SELECT other, group_id FROM reached JOIN links USING (airport_id) WHERE group_id < other
)
SELECT airport_id, min(group_id) AS group_id,
    count(*) OVER (PARTITION BY min(group_id)) AS group_size
FROM reached
GROUP BY airport_id
