-- uses: scan_sensors, poll_readings
SELECT s.*, sensor_id, value, time_text
FROM scan_sensors s JOIN poll_readings r ON r.poll_id = s.poll_id AND sensor_id = strict_id
QUALIFY sensor_pos = min(sensor_pos) OVER (PARTITION BY s.poll_id, location_pos, pollutant)
