-- uses: listed_stations
WITH listed AS (
    SELECT poll_id, location_pos, (generate_subscripts(sensors, 1) - 1)::INT AS sensor_pos,
           unnest(sensors) AS s
    FROM (SELECT *, json_extract(item, '$.sensors[*]') AS sensors FROM listed_stations)
), read AS (
    SELECT *, s ->> '$.parameter.name' AS name, s ->> '$.id' AS id_text,
           try_cast(trunc(try_cast(id_text AS DOUBLE)) AS BIGINT) AS id
    FROM listed
)
SELECT poll_id, location_pos, sensor_pos,
       lower(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS pollutant,
       if(json_type(s, '$.parameter.units') = 'VARCHAR', s ->> '$.parameter.units', '') AS unit,
       if(json_type(s, '$.id') = 'VARCHAR', NULL, id) AS strict_id, id AS lenient_id
FROM read
WHERE pollutant IN ('pm25', 'pm10', 'co') AND abs(id) < 2 ** 53
  AND regexp_full_match(id_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
