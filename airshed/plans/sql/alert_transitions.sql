-- uses: evaluate_alert_rules
WITH changes AS (
    SELECT rule, deployment_id, labels,
           unnest([pending_at, firing_at, resolved_at]) AS changed_at,
           unnest(['inactive', 'pending', if(firing_at IS NULL, 'pending', 'firing')])
               AS previous_state,
           unnest(['pending', 'firing', 'inactive']) AS state,
           pending_at AS active_since, severity, service, summary, description
    FROM evaluate_alert_rules JOIN (SELECT rule, description FROM alert_rules) USING (rule)
)
FROM changes WHERE changed_at IS NOT NULL
