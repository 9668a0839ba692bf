SELECT time_bucket(INTERVAL 15 SECOND, max(sampled_at)) AS tick FROM metric_samples
