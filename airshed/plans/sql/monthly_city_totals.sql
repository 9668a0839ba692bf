-- uses: named_city_days
SELECT city, strftime(event_date, '%Y-%m') AS month_text,
       count(DISTINCT event_date) AS days_reported, sum(sample_count)::BIGINT AS sample_count,
       string_agg(DISTINCT parameter, ',' ORDER BY parameter) AS parameters
FROM named_city_days
GROUP BY ALL
