-- The cumulative histogram of each metric and day.
SELECT metric, utc_date, le, count(*) FILTER (duration_seconds <= le) AS cumulative_count
FROM finite_samples, (SELECT le FROM duration_bounds)
GROUP BY metric, utc_date, le
