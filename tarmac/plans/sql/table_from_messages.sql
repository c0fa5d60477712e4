-- An empty table after all messages.
SELECT * EXCLUDE (msg_partition, msg_offset, update_count) FROM rebuilt_lookup
