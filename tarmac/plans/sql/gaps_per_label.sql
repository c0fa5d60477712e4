-- Missing texts and impossible positions per country label.
SELECT coalesce(nullif(country, ''), 'Unknown') AS country, count(*) AS airport_count,
    count(*) FILTER (coalesce(trim(city, ' '), '') IN ('', '\N')) AS missing_city,
    count(*) FILTER (coalesce(trim(iata, ' '), '') IN ('', '\N')) AS missing_iata,
    count(*) FILTER (coalesce(trim(icao, ' '), '') IN ('', '\N')) AS missing_icao,
    count(*) FILTER (coalesce(trim(timezone, ' '), '') IN ('', '\N')) AS missing_timezone,
    count(*) FILTER (airport_id NOT IN (SELECT airport_id FROM stored_positions)) AS bad_position
FROM airport_lookup
GROUP BY 1
