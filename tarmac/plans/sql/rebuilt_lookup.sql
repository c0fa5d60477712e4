-- Per airport, its last accepted message and the number of its accepted messages.
SELECT * EXCLUDE (msg_time, msg_key), count(*) OVER (PARTITION BY airport_id) AS update_count
FROM message_updates
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY msg_partition DESC, msg_offset DESC) = 1
