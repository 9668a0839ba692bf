-- uses: last_run_states, attempt_counters, run_duration_histogram, poll_pollutant_gauges
WITH attempts AS (
    SELECT deployment_id, sum(COLUMNS('errors|published')) FROM attempt_counters GROUP BY ALL
), gauges AS (
    SELECT g.* FROM poll_pollutant_gauges g JOIN location_pages USING (poll_id)
    QUALIFY row_number() OVER (
        PARTITION BY g.deployment_id ORDER BY requested_at DESC, poll_id DESC) = 1
), wide AS (
    SELECT deployment_id,
           coalesce(runs_total, 0)::VARCHAR AS ingestion_runs_total,
           coalesce(run_errors_total, 0)::VARCHAR AS ingestion_run_errors_total,
           printf('%.6f', coalesce(duration_sum, 0)) AS ingestion_run_duration_seconds_sum,
           coalesce(last_success_s, 0)::VARCHAR AS ingestion_last_success_timestamp_seconds,
           coalesce(consecutive_failures, 0)::VARCHAR AS ingestion_consecutive_failures,
           coalesce(fetch_errors, 0)::VARCHAR AS ingestion_fetch_errors_total,
           coalesce(publish_errors, 0)::VARCHAR AS ingestion_publish_errors_total,
           coalesce(published, 0)::VARCHAR AS ingestion_publish_total,
           printf('%.6f', coalesce(pm25_avg, 0)) AS air_quality_pm25_avg,
           printf('%.6f', coalesce(pm10_avg, 0)) AS air_quality_pm10_avg,
           printf('%.6f', coalesce(co_avg, 0)) AS air_quality_co_avg,
           coalesce(updated_at_s, 0)::VARCHAR AS air_quality_updated_at_timestamp_seconds
    FROM deployments
    LEFT JOIN last_run_states USING (deployment_id)
    LEFT JOIN attempts USING (deployment_id)
    LEFT JOIN gauges USING (deployment_id)
), bounds AS (
    SELECT *,
           unnest(['0.10', '0.25', '0.50', '1.00', '2.50', '5.00', '10.00', '30.00', '+Inf']) AS le
    FROM deployments
), buckets AS (
    SELECT deployment_id, le, coalesce(runs, 0)::VARCHAR AS runs
    FROM bounds LEFT JOIN run_duration_histogram USING (deployment_id, le)
)
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (deployment_id)) INTO NAME "sample" VALUE value_text)
UNION ALL SELECT deployment_id, 'ingestion_run_duration_seconds_bucket{le="' || le || '"}', runs
          FROM buckets
UNION ALL SELECT deployment_id, 'ingestion_run_duration_seconds_count', runs
          FROM buckets WHERE le = '+Inf'
