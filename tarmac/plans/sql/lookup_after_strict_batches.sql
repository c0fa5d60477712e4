-- The lookup table after the messages of the batches that weren't rolled back.
WITH winners AS (
    SELECT u.* EXCLUDE (msg_partition, msg_offset, msg_time, msg_key)
    FROM message_updates u JOIN strict_batch_outcomes USING (msg_partition)
    WHERE outcome = 'committed' AND msg_offset - batch_no * 100 BETWEEN 0 AND 99
    QUALIFY row_number()
        OVER (PARTITION BY airport_id ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM airport_lookup ANTI JOIN winners USING (airport_id)
