-- uses: named_city_days
WITH sizes AS (
    SELECT city, count(DISTINCT event_date) AS either_days,
           count(DISTINCT event_date) FILTER (parameter = 'pm25') AS fine,
           count(DISTINCT event_date) FILTER (parameter = 'pm10') AS coarse
    FROM named_city_days WHERE parameter IN ('pm25', 'pm10') GROUP BY city
)
SELECT city, either_days, fine + coarse - either_days AS both_days,
       either_days - coarse AS only_pm25_days, either_days - fine AS only_pm10_days
FROM sizes
