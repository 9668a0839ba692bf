-- uses: last_run_states
WITH aged AS (
    SELECT deployment_id, poll_interval_s, coalesce(s.last_success_s, 0) AS last_success_s,
           coalesce(s.consecutive_failures, 0) AS consecutive_failures,
           (SELECT coalesce(floor(epoch(max(finished_at))), 0)::BIGINT FROM poll_runs)
               - coalesce(s.last_success_s, 0) AS age_s
    FROM deployments LEFT JOIN last_run_states s USING (deployment_id)
)
SELECT * EXCLUDE (poll_interval_s),
       CASE WHEN last_success_s = 0 THEN 'starting'
            WHEN consecutive_failures > 0 OR age_s > greatest(120, 2 * poll_interval_s::HUGEINT)
                THEN 'degraded'
            ELSE 'ok' END AS health,
       CASE WHEN age_s >= 5400 THEN 'red' WHEN age_s >= 1800 THEN 'orange' ELSE 'green' END AS color
FROM aged
