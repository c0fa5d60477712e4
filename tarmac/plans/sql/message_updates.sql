-- The accepted messages in the stored shape, with position, time and key.
SELECT s.* EXCLUDE (input, arrival), msg_partition, msg_offset, msg_time, msg_key
FROM stored_inputs s JOIN distinct_messages ON arrival = [msg_partition, msg_offset]
WHERE input = 'messages'
