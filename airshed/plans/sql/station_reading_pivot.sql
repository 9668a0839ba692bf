-- uses: scan_locations, last_listed_sensors
SELECT poll_id, location_pos, name AS location, max(value) FILTER (pollutant = 'pm25') AS pm25,
       max(value) FILTER (pollutant = 'pm10') AS pm10, max(value) FILTER (pollutant = 'co') AS co,
       max(time_text) AS updated_at
FROM scan_locations JOIN last_listed_sensors USING (poll_id, location_pos)
GROUP BY ALL
