-- uses: polled_stations, scan_sensors, first_live_sensors
WITH requests AS (
    SELECT poll_id, location_pos, s.sensor_pos = live.sensor_pos AS found,
           1 + row_number() OVER (PARTITION BY poll_id ORDER BY location_pos, s.sensor_pos) AS n
    FROM polled_stations
    JOIN scan_sensors s USING (poll_id, location_pos)
    LEFT JOIN first_live_sensors live USING (poll_id, location_pos, pollutant)
    WHERE s.strict_id IS NOT NULL AND s.sensor_pos <= coalesce(live.sensor_pos, s.sensor_pos)
)
SELECT poll_id, deployment_id, coalesce(max(n), 1) AS requests_needed,
       count(*) FILTER (found) AS measurements,
       count(*) FILTER (found AND n > 10) AS measurements_lost,
       count(DISTINCT location_pos) FILTER (found) AS stations,
       stations - count(DISTINCT location_pos) FILTER (found AND n <= 10) AS stations_lost
FROM location_pages JOIN deployments USING (deployment_id) LEFT JOIN requests USING (poll_id)
GROUP BY poll_id, deployment_id
