-- The messages of all CSV files, summarised by key.
SELECT key_text, count(*) AS message_count, count(DISTINCT file_id) AS file_count,
    max([file_id, row_no])[1] AS last_file_id, max([file_id, row_no])[2] AS last_row_no
FROM csv_message_keys
GROUP BY ALL
