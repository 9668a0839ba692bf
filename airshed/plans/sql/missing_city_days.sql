-- uses: named_city_days
WITH neighbours AS (
    SELECT city, parameter, event_date AS previous_date,
           lead(event_date) OVER (PARTITION BY city, parameter ORDER BY event_date) AS next_date
    FROM named_city_days
)
SELECT city, parameter, event_date, previous_date, next_date
FROM neighbours
JOIN (SELECT DISTINCT event_date FROM named_city_days)
    ON previous_date < event_date AND event_date < next_date
