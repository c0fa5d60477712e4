-- The message key of every CSV record.
SELECT file_id, row_no,
    coalesce(max(coalesce(text, 'None')) FILTER (header_name = 'Airport ID'), 'unknown') AS key_text
FROM csv_cells
GROUP BY ALL
