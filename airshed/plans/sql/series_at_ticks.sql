-- uses: last_tick
WITH reached AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, sampled_at) + to_seconds(unnest(range(0, 315, 15)))
              AS tick
    FROM (SELECT DISTINCT * FROM metric_samples)
)
SELECT deployment_id, metric, labels, tick, sampled_at, value
FROM reached
WHERE sampled_at <= tick AND tick - INTERVAL 300 SECOND < sampled_at AND tick <= (FROM last_tick)
QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY deployment_id, metric, labels, tick)
    AND value IS NOT NULL
