-- uses: distinct_readings, station_distances
WITH RECURSIVE high AS (
    SELECT timezone('UTC', measurement_time)::DATE AS reading_date, [city, location] AS name,
           avg(value) AS mean_value
    FROM distinct_readings SEMI JOIN station_distances USING (city, location)
    WHERE parameter = 'pm25' AND unit = 'µg/m³' AND value >= 0
    GROUP BY ALL HAVING round(mean_value, 6) > 35
), links AS (
    SELECT reading_date, [city, location] AS reached, name AS onward
    FROM station_distances JOIN high ON name = [neighbour_city, neighbour_location]
    WHERE distance_m <= 5000
), chains (reading_date, name, reached) AS (
    SELECT reading_date, name, name FROM high
    UNION SELECT reading_date, name, onward FROM chains JOIN links USING (reading_date, reached)
)
SELECT reading_date, name[1] AS city, name[2] AS location, mean_value,
       min(reached)[1] AS hotspot_city, min(reached)[2] AS hotspot_location, count(*) AS stations
FROM chains JOIN high USING (reading_date, name)
GROUP BY reading_date, name, mean_value
