WITH windows AS (
    SELECT succeeded,
           time_bucket(INTERVAL 5 MINUTE, finished_at) - to_minutes(unnest(range(0, 30, 5)))
               AS window_start
    FROM poll_runs
)
SELECT window_start, count(*) AS runs, count(*) FILTER (NOT succeeded) AS run_errors,
       runs / 1800 AS run_rate, run_errors / 1800 AS error_rate
FROM windows
GROUP BY window_start
