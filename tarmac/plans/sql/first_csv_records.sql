-- The records that are published under the default cap.
SELECT file_id, row_no, key_text, raw_name
FROM csv_message_keys JOIN csv_records USING (file_id, row_no)
WHERE row_no <= 10000
