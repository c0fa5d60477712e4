-- The 20 countries with the most stored airports.
SELECT row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST)::INT AS place,
    country, count(*) AS airport_count
FROM airport_lookup
GROUP BY country
QUALIFY place <= 20
