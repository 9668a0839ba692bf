WITH latest AS (
    SELECT *, sampled_at > (SELECT max(sampled_at) FROM metric_samples) - to_seconds(300)
              AND NOT isnan(value) AS live
    FROM metric_samples
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id, metric, labels ORDER BY sampled_at DESC) = 1
)
SELECT deployment_id, metric, count(*) FILTER (live) AS live_series,
       max(value) FILTER (live) AS max_value, if(live_series > 0, 'ok', 'no_data') AS status
FROM latest
GROUP BY deployment_id, metric
