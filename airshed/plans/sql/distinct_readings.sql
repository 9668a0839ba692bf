SELECT city, location, parameter, unit, measurement_time,
       last(value ORDER BY kafka_timestamp, kafka_partition, kafka_offset, value) AS value,
       count(*) AS copies, count(DISTINCT value) > 1 AS revised, min(kafka_timestamp) AS first_seen
FROM archived_measurements
WHERE isfinite(value) AND COLUMNS(['city', 'location', 'unit', 'measurement_time']) IS NOT NULL
GROUP BY ALL
