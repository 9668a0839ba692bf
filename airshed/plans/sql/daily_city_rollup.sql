-- uses: processed_zone
SELECT event_date, city, parameter, unit,
       avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value,
       count(*) AS sample_count, max(measurement_time) AS last_measurement_time
FROM processed_zone
GROUP BY ALL
