-- uses: storage_usage, latest_job
WITH answers AS (
    SELECT *, try_cast(lag_body AS JSON) AS doc, doc -> '$.data.result[0].value[1]' AS number
    FROM status_probes
), signals AS (
    SELECT *,
           CASE WHEN (doc ->> '$.status') = 'success'
                     AND regexp_full_match(number, '"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"')
                THEN try_cast(number ->> '$' AS DOUBLE) END AS lag,
           CASE WHEN try_cast(trunc(lag) AS BIGINT) IS NULL THEN 'lag'
                WHEN used_ratio IS NULL THEN 'storage'
                WHEN job_label IS NULL THEN 'jobs' END AS failed_signal
    FROM answers JOIN storage_usage USING (probe_id) LEFT JOIN latest_job USING (probe_id)
), checked AS (
    SELECT probe_id, trunc(lag)::BIGINT AS kafka_lag, storage_label, job_label,
           if(lag > 500 OR used_ratio > 0.9 OR minutes_ago > 180, 'degraded', 'healthy') AS verdict
    FROM signals WHERE failed_signal IS NULL
)
SELECT probe_id, deployment_id, kafka_lag, j.storage_label, j.job_label, verdict, failed_signal
FROM signals LEFT JOIN checked j USING (probe_id)
