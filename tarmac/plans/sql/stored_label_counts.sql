-- Stored airports per country label.
SELECT coalesce(nullif(country, ''), 'Unknown') AS country, count(*) AS airport_count
FROM airport_lookup
GROUP BY 1
