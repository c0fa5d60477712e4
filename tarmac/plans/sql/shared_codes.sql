-- Codes that at least two stored airports have.
SELECT code_kind, code, count(*) AS airport_count, min(airport_id) AS first_airport_id,
    count(DISTINCT exact_country) AS country_count
FROM (
    SELECT *, unnest(['iata', 'icao']) AS code_kind, unnest([iata, icao]) AS code
    FROM comparable_airports
)
WHERE code IS NOT NULL
GROUP BY code_kind, code
HAVING count(*) > 1
