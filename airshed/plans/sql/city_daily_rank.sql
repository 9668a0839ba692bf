-- uses: named_city_days
SELECT event_date, city, parameter, unit, avg_value,
       rank() OVER (contest ORDER BY round(avg_value, 6) DESC) AS city_rank,
       count(*) OVER contest AS cities
FROM named_city_days
WINDOW contest AS (PARTITION BY event_date, parameter, unit)
