-- uses: first_live_sensors, last_listed_sensors
SELECT poll_id, location_pos, pollutant, f.sensor_id AS first_sensor_id, f.value AS first_value,
       l.sensor_id AS last_sensor_id, l.value AS last_value
FROM first_live_sensors f FULL JOIN last_listed_sensors l USING (poll_id, location_pos, pollutant)
WHERE f.sensor_id IS DISTINCT FROM l.sensor_id
