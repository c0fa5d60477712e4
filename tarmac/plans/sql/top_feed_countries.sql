-- The 20 countries with the most airports in an empty table after all messages.
SELECT row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST)::INT AS place,
    country, count(*) AS airport_count
FROM table_from_messages
GROUP BY country
QUALIFY place <= 20
