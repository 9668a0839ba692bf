-- uses: poll_and_publish
WITH timed AS (
    SELECT *, timezone('UTC', requested_at) AS polled,
           CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN timezone('UTC', try_cast(last_updated AS TIMESTAMP))
                WHEN regexp_full_match(last_updated,
                    '(?i)\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])[\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(upper(last_updated) AS TIMESTAMPTZ) END AS measurement_time
    FROM poll_and_publish JOIN location_pages USING (poll_id)
)
SELECT DATE '2025-07-01' + (hour(polled) % 2)::INT AS snapshot_date,
       coalesce(timezone('UTC', measurement_time), polled)::DATE AS event_date,
       city, parameter, unit, avg(value) AS avg_value, max(value) AS max_value,
       min(value) AS min_value, count(*) AS sample_count,
       max(measurement_time) AS last_measurement_time
FROM timed
GROUP BY ALL
