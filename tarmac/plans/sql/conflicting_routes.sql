-- Airports whose accepted messages have several keys or partitions.
SELECT airport_id, count(DISTINCT [msg_key]) AS key_count,
    count(DISTINCT msg_partition) AS partition_count, count(*) AS message_count
FROM message_updates
GROUP BY airport_id
HAVING key_count > 1 OR partition_count > 1
