-- Airports per country label at the end of each day on which a message was sent.
WITH days AS (
    SELECT DISTINCT make_timestamp(epoch_us(msg_time))::DATE AS utc_date FROM airport_messages
), statements AS (
    SELECT airport_id, country, msg_partition, msg_offset,
        make_timestamp(epoch_us(msg_time))::DATE AS sent_on
    FROM message_updates
    UNION ALL
    SELECT airport_id, country, NULL, NULL, '-infinity'::DATE FROM airport_lookup
), states AS (
    SELECT utc_date, coalesce(nullif(country, ''), 'Unknown') AS country
    FROM days JOIN statements ON sent_on <= utc_date
    QUALIFY row_number() OVER (
        PARTITION BY utc_date, airport_id ORDER BY msg_partition DESC NULLS LAST, msg_offset DESC
    ) = 1
)
SELECT utc_date, country, count(*) AS airport_count FROM states GROUP BY ALL
