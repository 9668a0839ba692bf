-- uses: scan_locations, station_reading_pivot
WITH calls AS (
    SELECT DISTINCT call_id, deployment_id, called_at,
           coalesce(lower(regexp_replace(arg_city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
               AS wanted
    FROM tool_calls WHERE tool = 'latest_readings'
), polls AS (
    SELECT call_id, wanted, poll_id
    FROM calls JOIN scan_locations USING (deployment_id)
    WHERE requested_at <= called_at AND wanted <> ''
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY requested_at DESC, poll_id DESC) = 1
), answers AS (
    SELECT call_id, contains(lower(concat_ws(' ', name, locality, timezone)), wanted) AS matched,
           location, pm25, pm10, co, updated_at
    FROM polls
    JOIN station_reading_pivot USING (poll_id)
    JOIN scan_locations USING (poll_id, location_pos)
    LEFT JOIN deployments USING (deployment_id)
    WHERE updated_at <> '' AND location_pos < coalesce(location_limit, 3)
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY matched DESC, location_pos) = 1
)
SELECT call_id,
       CASE WHEN wanted = '' THEN 'rejected' WHEN matched IS NULL THEN 'no_data'
            ELSE 'ok' END AS status,
       matched, location, pm25, pm10, co, updated_at
FROM calls LEFT JOIN answers USING (call_id)
