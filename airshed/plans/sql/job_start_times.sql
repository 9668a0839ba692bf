WITH lists AS (
    SELECT probe_id, json_extract(try_cast(jobs_body AS JSON), '$.activeapps[*]') AS active,
           active || json_extract(try_cast(jobs_body AS JSON), '$.completedapps[*]') AS jobs
    FROM status_probes
), listed AS (
    SELECT *, (generate_subscripts(jobs, 1) - 1)::INT AS job_pos, unnest(jobs) AS job FROM lists
), texts AS (
    SELECT *, regexp_replace(job ->> '$.starttime', 'GMT$', 'Z') AS written,
           try_cast((job -> '$.starttime')::VARCHAR AS DOUBLE) AS number
    FROM listed
), timed AS (
    SELECT *, CASE
        WHEN number IS NOT NULL THEN try_cast(trunc(number) AS BIGINT)::HUGEINT * 1000
        WHEN regexp_full_match(written, '\d+')
            THEN nullif(try_cast(written AS BIGINT), 0)::HUGEINT * 1000
        ELSE epoch_us(
            CASE WHEN regexp_full_match(written,
                     '(?i)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                 THEN try_cast(upper(written) AS TIMESTAMPTZ) END) END AS micros
    FROM texts
)
SELECT probe_id, job_pos, if(job_pos < len(active), 'active', 'completed') AS job_list,
       if(json_type(job, '$.name') = 'VARCHAR', job ->> '$.name', '') AS name,
       CASE WHEN micros BETWEEN -62135596800000000 AND 253402300799999999
            THEN make_timestamptz(micros::BIGINT) END AS started_at
FROM timed
