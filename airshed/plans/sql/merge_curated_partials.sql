SELECT event_date, city, parameter, unit,
       weighted_avg(avg_value, sample_count) AS avg_value, max(max_value) AS max_value,
       min(min_value) AS min_value, sum(sample_count)::BIGINT AS sample_count,
       max(last_measurement_time) AS last_measurement_time, count(*) AS partials
FROM curated_partials
WHERE sample_count >= 1 AND isfinite(avg_value) AND isfinite(max_value) AND isfinite(min_value)
GROUP BY ALL
