-- uses: scan_sensor_hours
SELECT poll_id, sensor_id, coalesce(value, 0) AS value, time_text
FROM scan_sensor_hours
WHERE result_pos = 0
QUALIFY request_id = max(request_id) OVER (PARTITION BY poll_id, sensor_id)
