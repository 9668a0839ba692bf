-- uses: station_distances
SELECT city, location, row_number() OVER w::INT AS place, neighbour_city, neighbour_location,
       distance_m
FROM station_distances
WHERE distance_m <= 10000 AND (city, location) <> (neighbour_city, neighbour_location)
WINDOW w AS (PARTITION BY city, location ORDER BY distance_m, neighbour_city, neighbour_location)
QUALIFY place <= 3
