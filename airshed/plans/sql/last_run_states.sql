-- uses: run_state_history
SELECT * FROM run_state_history
QUALIFY runs_total = max(runs_total) OVER (PARTITION BY deployment_id)
