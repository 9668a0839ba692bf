-- uses: series_at_ticks, counter_rates
WITH lines (metric, panel, line) AS (
    VALUES ('air_quality_pm25_avg', 'air_quality', 'pm25'),
           ('air_quality_pm10_avg', 'air_quality', 'pm10'),
           ('air_quality_co_avg', 'air_quality', 'co'),
           ('ingestion_runs_total', 'ingestion', 'run_rate'),
           ('ingestion_run_errors_total', 'ingestion', 'run_error_rate'),
           ('ingestion_publish_errors_total', 'ingestion', 'publish_error_rate'),
           ('ingestion_last_success_timestamp_seconds', 'freshness', 'seconds_since_success')
), points AS (
    SELECT deployment_id, labels, panel, line, tick,
           CASE WHEN panel = 'air_quality' THEN value
                WHEN panel = 'ingestion' AND range_s = 1800 THEN rate
                WHEN panel = 'freshness' AND isfinite(value) THEN epoch(tick) - value END AS shown
    FROM (FROM series_at_ticks UNION ALL BY NAME FROM counter_rates) JOIN lines USING (metric)
    WHERE shown IS NOT NULL AND epoch(tick) % 60 = 0 AND tick > (FROM last_tick) - to_hours(24)
)
SELECT * EXCLUDE (shown), shown AS value,
       CASE WHEN panel <> 'freshness' THEN NULL WHEN shown >= 5400 THEN 'red'
            WHEN shown >= 1800 THEN 'orange' ELSE 'green' END AS color
FROM points
QUALIFY panel <> 'freshness' OR tick = max(tick) OVER (PARTITION BY deployment_id, labels, line)
