-- uses: named_city_days
SELECT parameter, unit, row_number() OVER w::INT AS place, event_date, city, avg_value, max_value,
       sample_count
FROM named_city_days
WINDOW w AS (PARTITION BY parameter, unit ORDER BY round(avg_value, 6) DESC, event_date, city)
QUALIFY place <= 10
