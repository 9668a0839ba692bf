-- uses: late_data_partials
WITH received AS (
    SELECT time_bucket(INTERVAL 1 HOUR, msg_timestamp) AS batch_start, count(*) AS messages
    FROM topic_messages GROUP BY ALL
), produced AS (
    SELECT snapshot_ts - INTERVAL 1 HOUR AS batch_start, sum(sample_count) AS samples,
           count(*) AS partials
    FROM late_data_partials GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(min(batch_start), max(batch_start), INTERVAL 1 HOUR))
           AS batch_start
    FROM received
)
SELECT row_number() OVER (ORDER BY batch_start) - 1 AS batch_id, batch_start,
       if(messages IS NULL, 'empty', 'ok') AS status, coalesce(messages, 0) AS raw_rows,
       coalesce(samples, 0)::BIGINT AS processed_rows, coalesce(partials, 0) AS curated_rows
FROM hours LEFT JOIN received USING (batch_start) LEFT JOIN produced USING (batch_start)
