WITH fetches AS (
    SELECT run_id, count(*) AS attempts, bool_or(succeeded) AS fetched
    FROM (SELECT DISTINCT * FROM poll_attempts) WHERE stage = 'fetch' GROUP BY ALL
), publishes AS (
    SELECT run_id, count(DISTINCT record_no) AS tried,
           tried - count(DISTINCT record_no) FILTER (succeeded) AS lost
    FROM poll_attempts WHERE stage = 'publish' GROUP BY run_id
)
SELECT run_id, coalesce(attempts, 0) AS fetch_attempts, coalesce(tried, 0) AS records,
       coalesce(lost, 0) AS failed_records,
       CASE WHEN fetched IS NOT TRUE THEN 'fetch' WHEN lost > 0 THEN 'publish' END AS failed_stage,
       succeeded = (failed_stage IS NULL) AS log_agrees
FROM (SELECT run_id FROM poll_attempts UNION SELECT run_id FROM poll_runs)
LEFT JOIN fetches USING (run_id)
LEFT JOIN publishes USING (run_id)
LEFT JOIN poll_runs USING (run_id)
