-- The members of every message that is a JSON object; of a repeated one the last.
SELECT msg_partition, msg_offset, msg_time, member.key AS member_name,
    arg_max_null(member.value ->> '$', member.id) AS text
FROM (SELECT *, decode(msg_value, 'replace') AS body FROM distinct_messages),
    json_each(CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END) AS member
GROUP BY ALL
