-- uses: distinct_readings
SELECT city, location, hour(timezone('UTC', measurement_time))::INT AS hour_of_day,
       count(*) AS readings, median(value) AS median_value,
       median_value / avg(median_value) OVER (PARTITION BY city, location) AS relative_level
FROM distinct_readings
WHERE parameter = 'pm25' AND unit = 'µg/m³' AND value > 0
GROUP BY city, location, hour_of_day
