-- Per airport the later of its last message and last correction, or else its stored row.
WITH last_messages AS (
    SELECT * EXCLUDE (msg_partition, msg_offset, msg_key)
    FROM message_updates
    QUALIFY row_number()
        OVER (PARTITION BY airport_id ORDER BY msg_partition DESC, msg_offset DESC) = 1
), candidates AS (
    SELECT *, 'message' AS origin FROM last_messages
    UNION ALL SELECT *, 'correction' FROM last_corrections
    UNION ALL SELECT *, NULL, 'table' FROM airport_lookup
)
SELECT * EXCLUDE (msg_time)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY msg_time DESC NULLS LAST, origin) = 1
