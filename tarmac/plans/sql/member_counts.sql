-- The JSON members that occur in the log.
SELECT member_name, member_name IN (SELECT label FROM raw_field_labels) AS expected,
    count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM message_members
GROUP BY member_name
