-- uses: scan_locations, scan_sensors
WITH listings AS (
    SELECT *, (pollutant, unit, name, locality) AS state, row_number() OVER w AS place,
           state IS DISTINCT FROM lag(state) OVER w AS changed
    FROM scan_sensors JOIN scan_locations USING (poll_id, location_pos)
    WINDOW w AS (PARTITION BY lenient_id ORDER BY requested_at, poll_id, location_pos, sensor_pos)
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY lenient_id ORDER BY place)::INT AS version
    FROM listings
)
SELECT lenient_id AS sensor_id, version, pollutant, unit, name, locality,
       min(requested_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY lenient_id ORDER BY version) AS valid_to,
       count(*) AS listings
FROM numbered
GROUP BY lenient_id, version, pollutant, unit, name, locality
