-- uses: processed_zone
WITH hourly AS (
    SELECT * EXCLUDE (event_date), time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS hour_start,
           hour_start + INTERVAL 1 HOUR AS snapshot_ts,
           timezone('UTC', coalesce(measurement_time, fetched_at, snapshot_ts))::DATE AS event_date
    FROM processed_zone
)
SELECT snapshot_ts, event_date, city, parameter, unit,
       avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value,
       count(*) AS sample_count, max(measurement_time) AS last_measurement_time,
       timezone('UTC', snapshot_ts)::DATE AS snapshot_date,
       (timezone('UTC', hour_start)::DATE - event_date)::INT AS days_late
FROM hourly
GROUP BY ALL
