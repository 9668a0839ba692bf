-- uses: named_city_days
SELECT d.event_date, d.city, d.parameter, d.unit, d.avg_value,
       any_value(e.avg_value) FILTER (e.event_date = d.event_date - 1) AS previous_value,
       if(previous_value > 0, d.avg_value / previous_value, NULL) AS change_ratio,
       weighted_avg(e.avg_value, e.sample_count) AS week_mean, count(*) AS week_days
FROM named_city_days d
JOIN named_city_days e
    ON e.city = d.city AND e.parameter = d.parameter AND e.unit IS NOT DISTINCT FROM d.unit
    AND d.event_date - e.event_date BETWEEN 0 AND 6
GROUP BY 1, 2, 3, 4, 5
