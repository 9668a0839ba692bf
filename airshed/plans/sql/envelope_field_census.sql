-- uses: json_messages
WITH objects AS (
    SELECT kafka_timestamp, '' AS prefix, doc::JSON AS object FROM json_messages
    UNION ALL SELECT kafka_timestamp, 'result.', doc -> '$.result' FROM json_messages
    UNION ALL SELECT kafka_timestamp, 'result.coordinates.', doc -> '$.result.coordinates'
              FROM json_messages
    UNION ALL SELECT kafka_timestamp, 'result.measurements[].',
                     unnest(json_extract(doc, '$.result.measurements[*]'))
              FROM json_messages
), fields AS (
    SELECT *, unnest(json_keys(object)) AS name FROM objects WHERE json_type(object) = 'OBJECT'
), typed AS (
    SELECT kafka_timestamp, prefix || name AS path, lower(json_type(object, '/' || name)) AS kind
    FROM fields
)
SELECT path,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
       count(*) AS occurrences,
       path IN ('source', 'country', 'fetched_at', 'result', 'result.location', 'result.city',
                'result.country', 'result.coordinates', 'result.coordinates.latitude',
                'result.coordinates.longitude', 'result.measurements',
                'result.measurements[].parameter', 'result.measurements[].value',
                'result.measurements[].unit', 'result.measurements[].lastUpdated') AS known,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM typed
GROUP BY ALL
