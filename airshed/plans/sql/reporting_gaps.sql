-- uses: distinct_readings
SELECT city, location, parameter, unit, lag(measurement_time) OVER w AS last_before,
       measurement_time AS first_after,
       (epoch_us(first_after) - epoch_us(last_before)) / 36e8 AS gap_hours
FROM distinct_readings
WINDOW w AS (PARTITION BY city, location, parameter, unit ORDER BY measurement_time)
QUALIFY gap_hours > 1
