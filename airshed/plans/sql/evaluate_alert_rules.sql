-- uses: alert_rules, series_at_ticks, counter_rates
WITH signals AS (
    FROM series_at_ticks WHERE NOT isnan(value) UNION ALL BY NAME FROM counter_rates
), breaches AS (
    SELECT *, epoch(tick) - 15 * row_number() OVER (
                  PARTITION BY rule, deployment_id, labels ORDER BY tick) AS spell
    FROM signals JOIN alert_rules USING (metric)
    WHERE CASE rule WHEN 'no_successful_run' THEN epoch(tick) - value > 5400
                    WHEN 'consecutive_failures' THEN value >= 3
                    WHEN 'publish_error_rate' THEN range_s = 900 AND rate > 0.05
                    WHEN 'run_error_rate' THEN rate > 0.01 END
)
SELECT rule, deployment_id, labels, min(tick) AS pending_at,
       CASE WHEN pending_at + to_seconds(hold_s) <= max(tick)
            THEN pending_at + to_seconds(hold_s) END AS firing_at,
       CASE WHEN max(tick) < (FROM last_tick) THEN max(tick) + to_seconds(15) END AS resolved_at,
       severity, service, summary
FROM breaches
GROUP BY rule, deployment_id, labels, spell, hold_s, severity, service, summary
