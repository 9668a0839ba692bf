-- uses: distinct_readings
SELECT city, location, parameter, unit, measurement_time, count(*) OVER w AS readings,
       avg(value) OVER w AS mean_value, max(value) OVER w AS max_value
FROM distinct_readings
WHERE value >= 0
WINDOW w AS (PARTITION BY city, location, parameter, unit ORDER BY epoch_us(measurement_time)
             RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
