-- The publisher's counts over three runs of equally many files, with an expiry before the last.
SELECT run_no::INT AS run_no, count(file_id) AS file_count,
    coalesce(sum(sent), 0)::BIGINT AS messages_sent,
    (sum(coalesce(sum(sent), 0)) OVER (ORDER BY run_no))::BIGINT AS messages_sent_total,
    if(run_no = 3, messages_sent, messages_sent_total) AS messages_retained
FROM range(1, 4) runs(run_no)
    LEFT JOIN (
        SELECT file_id, messages_sent AS sent,
            1 + 3 * (row_number() OVER (ORDER BY file_id) - 1) // count(*) OVER () AS run_no
        FROM messages_per_file
    ) USING (run_no)
GROUP BY run_no
