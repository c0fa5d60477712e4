-- What becomes of each batch of 100 offsets if one over-wide value rolls back the whole.
WITH verdicts AS (
    SELECT msg_partition, (msg_offset - (msg_offset % 100 + 100) % 100) // 100 AS batch_no,
        len(errors) = 0 AS is_accepted,
        len(list_filter(errors, lambda label: label NOT LIKE '%:width')) > 0 AS is_invalid
    FROM checked_inputs
    WHERE input = 'messages'
)
SELECT msg_partition, batch_no, count(*) AS received,
    count(*) FILTER (is_invalid) AS invalid,
    count(*) FILTER (NOT is_invalid AND NOT is_accepted) AS too_wide,
    count(*) FILTER (is_accepted) AS accepted,
    CASE WHEN too_wide > 0 THEN 'rolled_back'
        WHEN accepted = 0 THEN 'skipped'
        ELSE 'committed'
    END AS outcome,
    CASE WHEN too_wide > 0 THEN accepted ELSE 0 END AS lost
FROM verdicts
GROUP BY msg_partition, batch_no
