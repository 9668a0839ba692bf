-- uses: distinct_readings
WITH numbered AS (
    SELECT *, row_number() OVER (
                  PARTITION BY city, location, parameter, unit ORDER BY measurement_time)
            - row_number() OVER (
                  PARTITION BY city, location, parameter, unit, value ORDER BY measurement_time)
            AS spell
    FROM distinct_readings
)
SELECT city, location, parameter, unit, min(measurement_time) AS first_time,
       max(measurement_time) AS last_time, value, count(*) AS readings
FROM numbered
GROUP BY city, location, parameter, unit, value, spell
HAVING count(*) >= 6
