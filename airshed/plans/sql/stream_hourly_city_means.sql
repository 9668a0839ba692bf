-- uses: processed_zone
SELECT time_bucket(INTERVAL 1 HOUR, measurement_time) AS hour_start, city, parameter, unit,
       count(*) AS readings, avg(value) AS avg_value, max(value) AS max_value
FROM (SELECT DISTINCT city, location, parameter, unit, measurement_time, value FROM processed_zone)
WHERE measurement_time IS NOT NULL
GROUP BY ALL
