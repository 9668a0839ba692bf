WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY deployment_id ORDER BY finished_at, run_id) AS place
    FROM poll_runs
)
SELECT run_id, deployment_id, finished_at, place AS runs_total,
       count(*) FILTER (NOT succeeded) OVER w AS run_errors_total,
       sum(if(isfinite(duration_s), duration_s, 0)) OVER w AS duration_sum,
       place - max(if(succeeded, place, 0)) OVER w AS consecutive_failures,
       coalesce(floor(epoch(max(finished_at) FILTER (succeeded) OVER w)), 0)::BIGINT
           AS last_success_s
FROM numbered
WINDOW w AS (PARTITION BY deployment_id ORDER BY place)
