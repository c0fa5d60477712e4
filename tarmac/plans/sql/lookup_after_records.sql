-- The lookup table after the staged records, with what happened to each row.
WITH winners AS (SELECT * EXCLUDE (input, arrival) FROM last_inputs WHERE input = 'records')
SELECT *,
    CASE WHEN airport_id IN (SELECT airport_id FROM airport_lookup) THEN 'replaced'
        ELSE 'inserted'
    END AS action
FROM winners
UNION ALL
SELECT *, 'kept' FROM airport_lookup ANTI JOIN winners USING (airport_id)
