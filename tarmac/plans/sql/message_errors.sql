-- One row per rejected message and failing column.
SELECT msg_partition, msg_offset, split_part(label, ':', 1) AS field,
    split_part(label, ':', 2) AS rule, key_text
FROM (SELECT *, unnest(errors) AS label FROM checked_inputs WHERE input = 'messages')
