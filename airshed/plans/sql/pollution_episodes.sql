-- uses: named_city_days
WITH high AS (
    SELECT *, event_date - row_number() OVER (PARTITION BY city ORDER BY event_date)::INT AS spell
    FROM named_city_days
    WHERE parameter = 'pm25' AND unit = 'µg/m³' AND round(avg_value, 6) > 35
), spells AS (
    SELECT city, min(event_date) AS first_date, max(event_date) AS last_date, count(*) AS day_count,
           weighted_avg(avg_value, sample_count) AS mean_pm25
    FROM high GROUP BY city, spell HAVING count(*) >= 2
)
SELECT *, (SELECT max(max_value) FROM named_city_days d
           WHERE d.city = s.city AND parameter = 'pm10' AND unit = 'µg/m³'
             AND event_date BETWEEN first_date AND last_date) AS peak_pm10
FROM spells s
