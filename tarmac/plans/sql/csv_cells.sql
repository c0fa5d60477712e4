-- For every CSV record, the field under each header name; null if the record is too short.
WITH headers AS (
    SELECT file_id, text AS header_name, max(field_no) AS field_no
    FROM csv_fields WHERE row_no = 0 GROUP BY ALL
)
SELECT file_id, row_no, header_name, text
FROM (SELECT DISTINCT file_id, row_no FROM csv_fields WHERE row_no > 0)
    LEFT JOIN headers USING (file_id)
    LEFT JOIN csv_fields USING (file_id, row_no, field_no)
