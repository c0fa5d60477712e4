-- The ranges of offsets missing between each partition's first and last.
SELECT msg_partition,
    lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count
FROM distinct_messages
QUALIFY missing_count > 0
