-- How many messages each CSV file gives, or why it gives none.
SELECT file_id,
    CASE WHEN try(decode(file_bytes)) IS NULL THEN 'unreadable'
        WHEN records IS NULL THEN 'no_rows'
        ELSE 'sent'
    END AS status,
    coalesce(records, 0) AS messages_sent
FROM airport_files
    LEFT JOIN (SELECT file_id, count(*) AS records FROM csv_records GROUP BY ALL) USING (file_id)
