-- The lookup table after the messages sent before the default restore point.
WITH winners AS (
    SELECT * EXCLUDE (msg_partition, msg_offset, msg_time, msg_key)
    FROM message_updates
    WHERE msg_time < TIMESTAMPTZ '2024-03-16 00:00:00+00'
    QUALIFY row_number()
        OVER (PARTITION BY airport_id ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM airport_lookup ANTI JOIN winners USING (airport_id)
