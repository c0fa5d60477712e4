-- The three cities with the most airports under each country label.
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, city)::INT AS place,
    city, count(*) AS airport_count
FROM (SELECT coalesce(nullif(country, ''), 'Unknown') AS country, city FROM airport_lookup)
WHERE city <> ''
GROUP BY country, city
QUALIFY place <= 3
