-- uses: listed_stations
SELECT * EXCLUDE (item),
       if(json_type(item, '$.name') = 'VARCHAR', item ->> '$.name', '') AS name,
       if(json_type(item, '$.locality') = 'VARCHAR', item ->> '$.locality', '') AS locality,
       if(json_type(item, '$.timezone') = 'VARCHAR', item ->> '$.timezone', '') AS timezone,
       try_cast(trunc(try_cast((item -> '$.country.id')::VARCHAR AS DOUBLE)) AS BIGINT)
           AS country_id,
       if(json_type(item, '$.country.code') = 'VARCHAR', item ->> '$.country.code', '')
           AS country_code,
       try_cast((item -> '$.coordinates.latitude')::VARCHAR AS DOUBLE) AS latitude,
       try_cast((item -> '$.coordinates.longitude')::VARCHAR AS DOUBLE) AS longitude,
       coalesce(json_array_length(item, '$.sensors'), 0)::INT AS listed_sensors
FROM listed_stations
