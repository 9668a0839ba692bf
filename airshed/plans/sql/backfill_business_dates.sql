-- uses: processed_zone, backfill_requests
WITH marked AS (
    SELECT *, event_date IN (SELECT business_date FROM backfill_requests WHERE status = 'accepted')
              AS rebuilt
    FROM processed_zone
)
SELECT event_date, city, parameter, unit, DATE '2025-07-01' + rebuilt::INT AS snapshot_date,
       avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value,
       count(*) AS sample_count, max(measurement_time) AS last_measurement_time
FROM marked
WHERE rebuilt OR kafka_timestamp < '2025-06-01 12:00:00Z'
GROUP BY ALL
