-- uses: run_state_history
WITH streaks AS (
    SELECT deployment_id, runs_total - consecutive_failures AS streak,
           arg_min(run_id, runs_total) AS first_run_id, min(finished_at) AS started_at,
           count(*) AS failed_runs, max(runs_total) + 1 AS next_place
    FROM run_state_history WHERE consecutive_failures > 0 GROUP BY ALL
)
SELECT first_run_id, s.deployment_id, started_at, failed_runs, finished_at AS recovered_at,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS outage_s
FROM streaks s
LEFT JOIN run_state_history h ON h.deployment_id = s.deployment_id AND runs_total = next_place
