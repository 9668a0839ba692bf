-- uses: distinct_readings
WITH centred AS (
    SELECT city, location, parameter, unit, measurement_time, value,
           median(value) OVER w AS median_value
    FROM distinct_readings
    WINDOW w AS (PARTITION BY city, location, parameter, unit)
    QUALIFY count(*) OVER w >= 10
)
SELECT *, median(abs(value - median_value)) OVER channel AS mad,
       (value - median_value) / (1.4826 * mad) AS score
FROM centred
WINDOW channel AS (PARTITION BY city, location, parameter, unit)
QUALIFY mad > 0 AND abs(score) > 5
