-- uses: json_messages
WITH listed AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.result.measurements[*]') AS items FROM json_messages)
), texts AS (
    SELECT *, doc ->> '$.fetched_at' AS fetched_text, item ->> '$.lastUpdated' AS time_text
    FROM listed
), flat AS (
    SELECT CASE WHEN regexp_full_match(fetched_text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN timezone('UTC', try_cast(fetched_text AS TIMESTAMP))
                WHEN regexp_full_match(fetched_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(fetched_text AS TIMESTAMPTZ) END AS fetched_at,
           doc ->> '$.country' AS source_country, doc ->> '$.result.country' AS country,
           doc ->> '$.result.city' AS city, doc ->> '$.result.location' AS location,
           try_cast((doc -> '$.result.coordinates.latitude')::VARCHAR AS DOUBLE) AS latitude,
           try_cast((doc -> '$.result.coordinates.longitude')::VARCHAR AS DOUBLE) AS longitude,
           item ->> '$.parameter' AS parameter,
           try_cast((item -> '$.value')::VARCHAR AS DOUBLE) AS value,
           item ->> '$.unit' AS unit,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN timezone('UTC', try_cast(time_text AS TIMESTAMP))
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(time_text AS TIMESTAMPTZ) END AS measurement_time,
           kafka_timestamp, kafka_partition, kafka_offset, ingested_at, place
    FROM texts
), printed AS (
    SELECT *, value::VARCHAR AS plain,
           trim(regexp_replace(plain, 'e.*|[-.]', '', 'g'), '0') AS digits
    FROM flat
    WHERE parameter IS NOT NULL AND value IS NOT NULL
    QUALIFY place = min(place) OVER (
        PARTITION BY kafka_partition, kafka_offset, parameter, value, measurement_time)
)
SELECT * EXCLUDE (place, plain, digits),
       timezone('UTC', coalesce(measurement_time, fetched_at, ingested_at))::DATE AS event_date,
       concat_ws('||', coalesce(city, ''), coalesce(location, ''), parameter,
           CASE WHEN value = 0 OR (abs(value) >= 1e-3 AND abs(value) < 1e7) THEN plain
                ELSE concat(if(value < 0, '-', ''), digits[1], '.',
                            coalesce(nullif(digits[2:], ''), '0'), 'E',
                            floor(log10(abs(value)))::INT) END,
           coalesce(timezone('UTC', measurement_time)::VARCHAR, ''),
           kafka_partition, kafka_offset) AS id_text,
       sha256(id_text) AS event_id
FROM printed
