-- uses: poll_and_publish
WITH polls AS (
    SELECT poll_id, deployment_id, requested_at,
           count(*) FILTER (parameter = 'pm25') AS pm25_count,
           count(*) FILTER (parameter = 'pm10') AS pm10_count,
           count(*) FILTER (parameter = 'co') AS co_count,
           avg(value) FILTER (parameter = 'pm25') AS pm25,
           avg(value) FILTER (parameter = 'pm10') AS pm10,
           avg(value) FILTER (parameter = 'co') AS co
    FROM poll_and_publish JOIN location_pages USING (poll_id)
    GROUP BY ALL
)
SELECT poll_id, deployment_id, pm25_count, pm10_count, co_count,
       coalesce(last_value(pm25 IGNORE NULLS) OVER w, 0) AS pm25_avg,
       coalesce(last_value(pm10 IGNORE NULLS) OVER w, 0) AS pm10_avg,
       coalesce(last_value(co IGNORE NULLS) OVER w, 0) AS co_avg,
       floor(epoch(requested_at))::BIGINT AS updated_at_s
FROM polls
WINDOW w AS (PARTITION BY deployment_id ORDER BY requested_at, poll_id)
