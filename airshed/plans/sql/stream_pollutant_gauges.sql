-- uses: processed_zone
WITH polls AS (
    SELECT source_country,
           lower(regexp_replace(parameter, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
               AS pollutant,
           fetched_at AS poll_time, avg(value) AS mean, count(*) AS size
    FROM processed_zone
    WHERE source_country IS NOT NULL AND fetched_at IS NOT NULL
      AND pollutant IN ('pm25', 'pm10', 'co')
    GROUP BY 1, 2, 3
    QUALIFY poll_time = max(poll_time) OVER (PARTITION BY source_country, pollutant)
), countries AS (
    SELECT source_country, unnest(['pm25', 'pm10', 'co']) AS pollutant, max(poll_time) AS updated_at
    FROM polls GROUP BY source_country
)
SELECT source_country, pollutant, coalesce(mean, 0) AS gauge, coalesce(size, 0) AS readings,
       poll_time, updated_at
FROM countries LEFT JOIN polls USING (source_country, pollutant)
