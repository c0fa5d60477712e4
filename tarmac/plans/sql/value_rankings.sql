-- The full ranking of stored airports by each of four columns.
SELECT group_column,
    row_number()
        OVER (PARTITION BY group_column ORDER BY count(*) DESC, group_value NULLS LAST)::INT
        AS place,
    group_value, count(*) AS airport_count
FROM (
    SELECT unnest(['country', 'timezone', 'dst', 'source']) AS group_column,
        unnest([country, timezone, dst, source]) AS group_value
    FROM airport_lookup
)
GROUP BY group_column, group_value
