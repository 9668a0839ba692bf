WITH calls AS (
    SELECT DISTINCT *,
           replace(replace(replace(tool, '\', '\\'), '"', '\"'), chr(10), '\n') AS escaped
    FROM tool_calls
), amounts AS (
    SELECT deployment_id, 'tool_calls_total' AS "sample", 1 AS amount FROM calls
    UNION ALL SELECT deployment_id, 'tool_errors_total', is_error::INT FROM calls
    UNION ALL SELECT deployment_id, 'tool_duration_ms_sum', coalesce(duration_ms, 0) FROM calls
    UNION ALL SELECT deployment_id, 'tool_calls_by_tool_total{tool="' || escaped || '"}', 1
              FROM calls
    UNION ALL SELECT deployment_id, 'tool_errors_by_tool_total{tool="' || escaped || '"}', 1
              FROM calls WHERE is_error
)
SELECT deployment_id, "sample", sum(amount)::VARCHAR AS value_text FROM amounts GROUP BY ALL
