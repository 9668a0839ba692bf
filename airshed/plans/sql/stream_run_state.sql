-- uses: last_run_states, run_duration_histogram
SELECT deployment_id, runs_total, run_errors_total, duration_sum,
       list(runs ORDER BY le::DOUBLE) AS bucket_counts, consecutive_failures, last_success_s
FROM last_run_states JOIN run_duration_histogram USING (deployment_id)
GROUP BY ALL
