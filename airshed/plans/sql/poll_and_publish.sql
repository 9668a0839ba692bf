-- uses: scan_locations, first_live_sensors
SELECT poll_id, location_pos,
       (row_number() OVER (PARTITION BY poll_id, location_pos ORDER BY sensor_pos) - 1)::INT
           AS measurement_pos,
       d.country AS source_country,
       strftime(timezone('UTC', requested_at), '%Y-%m-%dT%H:%M:%SZ') AS fetched_at,
       name AS location,
       if(regexp_full_match(coalesce(locality, ''), '[\s\v\x85\pZ]*'), name, locality) AS city,
       if(regexp_full_match(coalesce(country_code, ''), '[\s\v\x85\pZ]*'), d.country, country_code)
           AS country,
       latitude, longitude, pollutant AS parameter, value, unit, time_text AS last_updated
FROM scan_locations
JOIN deployments d USING (deployment_id)
JOIN first_live_sensors USING (poll_id, location_pos)
WHERE location_pos < location_limit
  AND contains(lower(concat_ws(' ', name, locality, timezone)),
      coalesce(lower(regexp_replace(d.city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ''))
