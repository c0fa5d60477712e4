-- Batch and upsert time per consumer and day.
SELECT consumer_id, utc_date, count(*) FILTER (is_batch) AS batch_runs,
    batch_runs - count(DISTINCT batch_id) FILTER (is_batch) AS reruns,
    coalesce(sum(record_count) FILTER (is_batch), 0)::BIGINT AS records_received,
    coalesce(sum(duration_seconds) FILTER (is_batch), 0) AS batch_seconds,
    coalesce(sum(duration_seconds) FILTER (NOT is_batch), 0) AS upsert_seconds,
    upsert_seconds / nullif(batch_seconds, 0) AS upsert_share,
    records_received / nullif(batch_seconds, 0) AS records_per_second
FROM (SELECT *, metric = 'batch_processing_time_seconds' AS is_batch FROM finite_samples)
WHERE is_batch OR metric = 'db_upsert_time_seconds'
GROUP BY consumer_id, utc_date
