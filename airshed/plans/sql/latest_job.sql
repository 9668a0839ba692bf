-- uses: job_start_times
WITH newest AS (
    SELECT *, (epoch_us(probed_at) - epoch_us(started_at)) / 6e7 AS minutes
    FROM job_start_times JOIN status_probes USING (probe_id)
    WHERE name <> '' AND started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY started_at DESC, job_pos) = 1
)
SELECT probe_id,
       coalesce(name || ' (' || printf('%.0f', minutes)::BIGINT || 'm ago)', 'unknown')
           AS job_label,
       started_at, coalesce(minutes, 9999) AS minutes_ago
FROM status_probes p LEFT JOIN newest USING (probe_id)
WHERE json_type(try_cast(p.jobs_body AS JSON)) = 'OBJECT'
