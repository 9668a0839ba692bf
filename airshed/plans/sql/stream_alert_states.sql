-- uses: alert_rules, evaluate_alert_rules
WITH watched AS (
    SELECT DISTINCT rule, deployment_id, labels FROM metric_samples JOIN alert_rules USING (metric)
)
SELECT rule, deployment_id, labels,
       CASE WHEN count(firing_at) FILTER (resolved_at IS NULL) > 0 THEN 'firing'
            WHEN count(pending_at) FILTER (resolved_at IS NULL) > 0 THEN 'pending'
            ELSE 'inactive' END AS state,
       max(pending_at) FILTER (resolved_at IS NULL) AS active_since, count(firing_at) AS times_fired
FROM watched LEFT JOIN evaluate_alert_rules USING (rule, deployment_id, labels)
GROUP BY ALL
