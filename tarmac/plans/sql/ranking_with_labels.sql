-- Every stored country in the order of the ranking, with its label and that label's airports.
SELECT row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST)::INT AS place,
    country, count(*) AS airport_count, coalesce(nullif(country, ''), 'Unknown') AS label,
    (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS label_count
FROM airport_lookup
GROUP BY country
