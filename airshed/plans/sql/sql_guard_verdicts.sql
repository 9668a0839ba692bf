WITH requests AS (
    SELECT DISTINCT call_id,
           coalesce(lower(regexp_replace(arg_sql, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
               AS text
    FROM tool_calls WHERE tool = 'run_sql'
), read AS (
    SELECT *, nullif(regexp_extract(text, '^(select|with|show|describe|explain)'), '') AS prefix,
           regexp_replace(
               text, '(?s)''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|`[^`]*`|--[^\r\n]*|/\*.*?\*/', ' ', 'g'
           ) AS code
    FROM requests
)
SELECT call_id,
       CASE WHEN text = '' THEN 'blank'
            WHEN prefix IS NULL THEN 'refused'
            WHEN prefix = 'with' AND 'insert' IN regexp_extract_all(code, '[\pL\p{Nd}_]+')
                THEN 'hidden_write'
            ELSE 'accepted' END AS verdict,
       prefix
FROM read
