-- uses: last_tick
WITH ranges (metric, range_s) AS (
    VALUES ('ingestion_runs_total', 1800), ('ingestion_run_errors_total', 1800),
           ('ingestion_publish_errors_total', 1800), ('ingestion_publish_errors_total', 900)
), steps AS (
    SELECT *, lag(sampled_at) OVER w AS previous_at,
           if(value < lag(value) OVER w, value, value - lag(value) OVER w) AS increase
    FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(value))
    WINDOW w AS (PARTITION BY deployment_id, metric, labels ORDER BY sampled_at)
), reached AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, sampled_at)
              + to_seconds(unnest(generate_series(0, range_s, 15))) AS tick
    FROM steps JOIN ranges USING (metric)
)
SELECT deployment_id, metric, labels, range_s, tick,
       sum(increase) FILTER (previous_at >= tick - to_seconds(range_s)) AS growth,
       growth / ((epoch_us(max(sampled_at)) - epoch_us(min(sampled_at))) / 1e6) AS rate
FROM reached
WHERE sampled_at <= tick AND tick <= (FROM last_tick)
GROUP BY deployment_id, metric, labels, range_s, tick
HAVING count(*) >= 2
