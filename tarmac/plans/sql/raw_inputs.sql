-- The raw records of all three inputs, each with its place in that input's order of arrival.
SELECT 'records' AS input, [record_id] AS arrival, * FROM airport_records
UNION ALL BY NAME
SELECT 'messages' AS input, [msg_partition, msg_offset] AS arrival, * FROM parsed_messages
UNION ALL BY NAME
SELECT 'files' AS input, [file_id, row_no] AS arrival, * FROM csv_records
