WITH lines AS (
    SELECT * EXCLUDE (body, parts), generate_subscripts(parts, 1)::INT AS line_no,
           trim(unnest(parts), ' ' || chr(9) || chr(13)) AS line
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM metric_scrapes)
)
SELECT *, regexp_full_match(line,
           '[a-zA-Z_:][\w:]*'
           || '(\{([a-zA-Z_]\w*="([^"\\]|\\.)*"(,[a-zA-Z_]\w*="([^"\\]|\\.)*")*)?\})?'
           || '[ \t]+([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]Inf)') AS is_sample
FROM lines
WHERE line <> '' AND NOT starts_with(line, '#')
