-- A profile of every raw column of the staged records.
WITH cells AS (
    SELECT * FROM airport_records
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS('^raw_')))
)
SELECT field, count(record_id) AS record_count, count(record_id) - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count, count(*) FILTER (text = '\N') AS placeholder_count,
    count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length
FROM (SELECT column_name AS field FROM (DESCRIBE airport_records) WHERE field LIKE 'raw%')
    LEFT JOIN cells USING (field)
GROUP BY field
