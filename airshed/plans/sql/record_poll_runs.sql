-- uses: polled_stations, poll_and_publish
WITH runs AS (
    SELECT poll_id AS run_id, deployment_id, requested_at,
           greatest(requested_at,
               (SELECT max(requested_at) FROM sensor_pages s WHERE s.poll_id = p.poll_id))
               AS finished_at,
           CASE WHEN http_status IS DISTINCT FROM 200
                  OR json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_response'
                WHEN poll_id NOT IN (SELECT poll_id FROM polled_stations) THEN 'no_stations'
                WHEN poll_id NOT IN (SELECT poll_id FROM poll_and_publish) THEN 'no_readings'
           END AS error,
           (SELECT count(DISTINCT location_pos) FROM poll_and_publish m WHERE m.poll_id = p.poll_id)
               AS published
    FROM location_pages p JOIN deployments USING (deployment_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY deployment_id ORDER BY finished_at, run_id) AS place
    FROM runs
)
SELECT run_id, deployment_id, finished_at,
       (epoch_us(finished_at) - epoch_us(requested_at)) / 1e6 AS duration_s,
       error IS NULL AS succeeded, error, published,
       place - max(if(succeeded, place, 0)) OVER w AS consecutive_failures,
       coalesce(floor(epoch(max(finished_at) FILTER (succeeded) OVER w)), 0)::BIGINT
           AS last_success_s
FROM numbered
WINDOW w AS (PARTITION BY deployment_id ORDER BY place)
