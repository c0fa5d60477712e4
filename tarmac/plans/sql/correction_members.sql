-- The members of every correction that is a JSON object; of a repeated one the last.
SELECT correction_id, member.key AS field, member.type AS json_type, member.value ->> '$' AS text
FROM airport_corrections,
    json_each(CASE WHEN try(json_type(record_json)) = 'OBJECT' THEN record_json END) AS member
QUALIFY row_number() OVER (PARTITION BY correction_id, member.key ORDER BY member.id DESC) = 1
