WITH RECURSIVE sightings AS (
    SELECT DISTINCT [city, location] AS name, latitude, longitude
    FROM archived_measurements WHERE city IS NOT NULL AND location IS NOT NULL
), links AS (
    SELECT DISTINCT a.name AS reached, b.name AS onward
    FROM sightings a JOIN sightings b USING (latitude, longitude)
    WHERE isfinite(latitude) AND isfinite(longitude)
), chains (name, reached) AS (
    SELECT name, name FROM sightings
    UNION SELECT name, onward FROM chains JOIN links USING (reached)
)
SELECT name[1] AS city, name[2] AS location, min(reached)[1] AS group_city,
       min(reached)[2] AS group_location, count(*) AS group_size
FROM chains
GROUP BY name
