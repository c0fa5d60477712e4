-- Messages, bytes and rejects per partition and UTC hour of sending.
SELECT msg_partition, to_timestamp(floor(epoch(m.msg_time) / 3600) * 3600) AS hour_start,
    count(*) AS message_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(airport_id) AS rejected
FROM distinct_messages m LEFT JOIN clean_update_log USING (msg_partition, msg_offset)
GROUP BY ALL
