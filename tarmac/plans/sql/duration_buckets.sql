-- The cumulative histogram, count and sum of each metric.
SELECT metric, le, count(*) FILTER (duration_seconds <= le) AS cumulative_count,
    count(*) AS sample_count, sum(duration_seconds) AS sum_seconds
FROM finite_samples, (SELECT le FROM duration_bounds)
GROUP BY metric, le
