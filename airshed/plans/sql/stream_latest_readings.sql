-- uses: processed_zone
SELECT city, location, parameter, value, unit, measurement_time, kafka_timestamp
FROM processed_zone
WHERE city IS NOT NULL AND location IS NOT NULL AND measurement_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, location, parameter
    ORDER BY (measurement_time, kafka_timestamp, kafka_partition, kafka_offset, value) DESC) = 1
