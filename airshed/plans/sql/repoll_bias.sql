-- uses: distinct_readings
WITH polled AS (
    SELECT timezone('UTC', measurement_time)::DATE AS reading_date, city, parameter, unit,
           count(*) AS polled_count, avg(value) AS polled_mean
    FROM archived_measurements WHERE isfinite(value) AND location IS NOT NULL GROUP BY ALL
), once AS (
    SELECT timezone('UTC', measurement_time)::DATE AS reading_date, city, parameter, unit,
           count(*) AS reading_count, avg(value) AS reading_mean,
           count(DISTINCT location) AS stations
    FROM distinct_readings GROUP BY ALL
)
FROM polled JOIN once USING (reading_date, city, parameter, unit)
