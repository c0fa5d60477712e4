-- Each CSV file's missing and unexpected columns, and its short and long records.
WITH headers AS (
    SELECT file_id, list(text) AS names FROM csv_fields WHERE row_no = 0 GROUP BY ALL
), widths AS (
    SELECT file_id, row_no, count(*) AS width FROM csv_fields WHERE row_no > 0 GROUP BY ALL
)
SELECT file_id,
    (SELECT coalesce(string_agg(label, '|' ORDER BY label), '')
        FROM raw_field_labels WHERE NOT list_contains(names, label)) AS missing_fields,
    (SELECT coalesce(string_agg(DISTINCT other, '|' ORDER BY other), '')
        FROM unnest(names) AS given(other)
        WHERE other NOT IN (SELECT label FROM raw_field_labels)) AS unexpected_fields,
    record_count, short_records, long_records
FROM (
    SELECT file_id, names, count(width) AS record_count,
        count(*) FILTER (width < len(names)) AS short_records,
        count(*) FILTER (width > len(names)) AS long_records
    FROM headers LEFT JOIN widths USING (file_id)
    GROUP BY ALL
)
