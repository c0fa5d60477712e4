-- Whether each staged record is accepted, and if not, why.
SELECT record_id, airport_id, len(c.errors) = 0 AS accepted,
    coalesce(array_to_string(c.errors, ','), '') AS errors
FROM checked_inputs c
WHERE input = 'records'
