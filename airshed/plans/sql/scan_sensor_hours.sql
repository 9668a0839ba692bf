WITH pages AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$.results[*]') AS items
    FROM sensor_pages
    WHERE http_status = 200 AND regexp_full_match(request_path, '/sensors/\d{1,18}/hours')
), listed AS (
    SELECT *, (generate_subscripts(items, 1) - 1)::INT AS result_pos, unnest(items) AS item
    FROM pages
), timed AS (
    SELECT *, item -> '$.period.datetimeTo' AS ending FROM listed
)
SELECT request_id, result_pos, poll_id, split_part(request_path, '/', 3)::BIGINT AS sensor_id,
       try_cast((item -> '$.value')::VARCHAR AS DOUBLE) AS value,
       if(json_type(ending, '$.utc') = 'VARCHAR', ending ->> '$.utc', '') AS time_text,
       CASE WHEN regexp_full_match(time_text,
                '(?i)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(upper(time_text) AS TIMESTAMPTZ) END AS measured_at
FROM timed
QUALIFY bool_and(value IS NOT NULL OR (item ->> '$.value') IS NULL) OVER (PARTITION BY request_id)
