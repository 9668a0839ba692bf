SELECT grouping(tool) = 1 AS is_total, tool, count(*) AS calls,
       count(*) FILTER (is_error) AS errors, coalesce(sum(duration_ms), 0)::BIGINT AS duration_ms,
       errors / nullif(calls, 0) AS error_ratio
FROM (SELECT DISTINCT * FROM tool_calls)
GROUP BY ROLLUP (tool)
