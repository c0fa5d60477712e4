-- Every timer reading with a finite duration once, with its UTC date.
SELECT DISTINCT *, make_timestamp(epoch_us(observed_at))::DATE AS utc_date
FROM batch_timings
WHERE isfinite(duration_seconds)
