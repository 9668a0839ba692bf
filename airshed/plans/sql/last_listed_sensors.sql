-- uses: scan_sensors, poll_readings
WITH chosen AS (
    FROM scan_sensors
    QUALIFY sensor_pos = max(sensor_pos) OVER (PARTITION BY poll_id, location_pos, pollutant)
)
SELECT s.*, sensor_id, value, time_text
FROM chosen s JOIN poll_readings r ON r.poll_id = s.poll_id AND sensor_id = lenient_id
