-- uses: scan_locations
SELECT name, locality, timezone, count(*) AS listings, min(requested_at) AS first_seen,
       max(requested_at) AS last_seen,
       NOT contains(lower(name || ' ' || locality), 'qelmora') AS timezone_only
FROM scan_locations
WHERE country_id = 111 AND contains(lower(concat_ws(' ', name, locality, timezone)), 'qelmora')
GROUP BY ALL
