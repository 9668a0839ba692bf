-- uses: scan_locations, scan_sensors, first_live_sensors
WITH checked AS (
    SELECT poll_id, location_pos, name AS location,
           CASE WHEN listed_sensors = 0 THEN 'no_sensors'
                WHEN (poll_id, location_pos) NOT IN (
                    SELECT (poll_id, location_pos) FROM scan_sensors WHERE strict_id IS NOT NULL
                ) THEN 'no_wanted_sensor'
                WHEN (poll_id, location_pos) NOT IN (
                    SELECT (poll_id, location_pos) FROM first_live_sensors
                ) THEN 'no_reading' END AS reason
    FROM scan_locations
)
SELECT *, poll_id NOT IN (SELECT poll_id FROM checked WHERE reason IS NULL) AS poll_failed
FROM checked
WHERE reason IS NOT NULL
