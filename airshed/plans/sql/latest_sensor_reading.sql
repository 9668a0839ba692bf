-- uses: scan_sensor_hours
SELECT sensor_id, value, measured_at, request_id
FROM scan_sensor_hours
WHERE value IS NOT NULL AND measured_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY measured_at DESC, request_id DESC, result_pos) = 1
