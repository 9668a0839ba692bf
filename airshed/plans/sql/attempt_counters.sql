SELECT deployment_id, time_bucket(INTERVAL 1 HOUR, attempted_at) AS hour_start,
       count(*) FILTER (stage = 'fetch' AND NOT succeeded) AS fetch_errors,
       count(*) FILTER (stage = 'publish' AND NOT succeeded) AS publish_errors,
       count(*) FILTER (stage = 'publish' AND succeeded) AS published
FROM (SELECT DISTINCT * FROM poll_attempts)
GROUP BY ALL
