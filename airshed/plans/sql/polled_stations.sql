-- uses: scan_locations
SELECT poll_id, location_pos
FROM scan_locations JOIN deployments USING (deployment_id)
WHERE location_pos < location_limit
  AND contains(lower(concat_ws(' ', name, locality, timezone)),
      coalesce(lower(regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ''))
