-- Received, valid and rejected rows per partition, copies included.
SELECT msg_partition, count(*) AS received, count(airport_id) AS valid,
    count(*) - count(airport_id) AS rejected
FROM airport_messages LEFT JOIN clean_update_log USING (msg_partition, msg_offset)
GROUP BY msg_partition
