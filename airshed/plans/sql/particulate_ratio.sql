-- uses: named_city_days
SELECT event_date, city, unit, any_value(avg_value) FILTER (parameter = 'pm25') AS pm25_mean,
       any_value(avg_value) FILTER (parameter = 'pm10') AS pm10_mean,
       if(pm10_mean > 0, pm25_mean / pm10_mean, NULL) AS ratio
FROM named_city_days
WHERE parameter IN ('pm25', 'pm10')
GROUP BY event_date, city, unit
