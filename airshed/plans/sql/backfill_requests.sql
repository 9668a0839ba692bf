WITH requests AS (
    SELECT DISTINCT call_id,
           regexp_replace(arg_job, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS job,
           regexp_replace(arg_date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS date_text
    FROM tool_calls WHERE tool = 'trigger_job'
)
SELECT call_id, job,
       if(try_cast(date_text AS DATE)::VARCHAR = date_text AND length(date_text) = 10,
          try_cast(date_text AS DATE), NULL) AS business_date,
       CASE WHEN coalesce(job, '') = '' THEN 'blank_job'
            WHEN business_date IS NULL THEN 'invalid_date' ELSE 'accepted' END AS status
FROM requests
