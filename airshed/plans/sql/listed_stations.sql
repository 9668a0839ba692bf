WITH pages AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$.results[*]') AS items
    FROM location_pages WHERE http_status = 200
)
SELECT poll_id, (generate_subscripts(items, 1) - 1)::INT AS location_pos, deployment_id,
       requested_at, unnest(items) AS item
FROM pages
