-- Airports per country label after all messages.
SELECT coalesce(nullif(country, ''), 'Unknown') AS country, count(*) AS airport_count
FROM lookup_after_messages
GROUP BY 1
