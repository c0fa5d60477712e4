-- Each country label's count before and after all messages, explained by additions and moves.
WITH journeys AS (
    SELECT was, now
    FROM (SELECT airport_id, coalesce(nullif(country, ''), 'Unknown') AS was FROM airport_lookup)
    RIGHT JOIN (
        SELECT airport_id, coalesce(nullif(country, ''), 'Unknown') AS now
        FROM lookup_after_messages
    ) USING (airport_id)
), names AS (
    SELECT was AS country FROM journeys UNION SELECT now FROM journeys
)
SELECT country,
    count(*) FILTER (was = country) AS count_before,
    count(*) FILTER (now = country) AS count_after,
    count(*) FILTER (now = country AND was IS NULL) AS added,
    count(*) FILTER (now = country AND was <> country) AS moved_in,
    count(*) FILTER (was = country AND now <> country) AS moved_out
FROM names JOIN journeys ON country IN (was, now)
GROUP BY country
