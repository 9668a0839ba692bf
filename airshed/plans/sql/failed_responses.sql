SELECT kind, poll_id, request_id, requested_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'undecodable'
            WHEN kind = 'location' THEN NULL
            WHEN len([1 FOR item IN json_extract(try_cast(body AS JSON), '$.results[*]')
                      IF (item ->> '$.value') IS NOT NULL
                      AND try_cast(json_extract(item, '$.value')::VARCHAR AS DOUBLE) IS NULL]) > 0
            THEN 'undecodable'
            WHEN NOT regexp_full_match(request_path, '/sensors/\d{1,18}/hours')
            THEN 'bad_request_path'
       END AS error
FROM (SELECT 'location' AS kind, * FROM location_pages
      UNION ALL BY NAME SELECT 'sensor' AS kind, * FROM sensor_pages)
WHERE error IS NOT NULL
