WITH positions AS (
    SELECT city, location, radians(latitude) AS north, radians(longitude) AS east
    FROM archived_measurements
    WHERE city IS NOT NULL AND location IS NOT NULL AND abs(latitude) <= 90
      AND abs(longitude) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY city, location ORDER BY (kafka_timestamp, latitude, longitude) DESC) = 1
)
SELECT a.city, a.location, b.city AS neighbour_city, b.location AS neighbour_location,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin((b.north - a.north) / 2) ** 2
           + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))))::BIGINT AS distance_m
FROM positions a JOIN positions b ON b.north BETWEEN a.north - 0.002 AND a.north + 0.002
