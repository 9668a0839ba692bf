-- uses: named_city_days
SELECT event_date, city, parameter, unit, avg_value,
       sum(avg_value * sample_count) OVER w / sum(sample_count) OVER w AS city_mean
FROM named_city_days
WINDOW w AS (PARTITION BY city, parameter, unit)
QUALIFY avg_value - city_mean > 1e-6
