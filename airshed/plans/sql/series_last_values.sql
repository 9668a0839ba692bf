SELECT deployment_id, metric, labels, count(DISTINCT sampled_at) AS samples,
       arg_max(value, sampled_at) FILTER (NOT isnan(value)) AS last_value,
       max(sampled_at) FILTER (NOT isnan(value)) AS last_sampled_at
FROM metric_samples
WHERE metric IN ('air_quality_pm25_avg', 'air_quality_pm10_avg', 'air_quality_co_avg')
  AND sampled_at >= (SELECT max(sampled_at) FROM metric_samples) - to_hours(24)
GROUP BY ALL
