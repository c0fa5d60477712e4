-- The lookup table after the corrections.
WITH winners AS (SELECT * EXCLUDE (submitted_at) FROM last_corrections)
SELECT * FROM winners
UNION ALL
SELECT * FROM airport_lookup ANTI JOIN winners USING (airport_id)
