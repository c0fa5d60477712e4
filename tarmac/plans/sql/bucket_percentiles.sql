-- Daily percentiles, interpolated within the histogram buckets.
WITH buckets AS (
    SELECT *, lag(le, 1, 0) OVER rising AS low, lag(cumulative_count, 1, 0) OVER rising AS below,
        max(cumulative_count) OVER (PARTITION BY metric, utc_date) AS samples
    FROM daily_duration_buckets
    WINDOW rising AS (PARTITION BY metric, utc_date ORDER BY le)
)
SELECT metric, utc_date, pct,
    CASE WHEN isinf(le) THEN 10
        ELSE low + (le - low) * (samples * pct / 100 - below) / (cumulative_count - below)
    END AS estimate_seconds
FROM (SELECT *, unnest([50, 95, 99]) AS pct FROM buckets)
WHERE cumulative_count * 100 >= samples * pct AND below * 100 < samples * pct
