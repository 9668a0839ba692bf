-- uses: named_city_days
WITH dust AS (
    SELECT event_date, city, sum(sample_count)::BIGINT AS dust_samples
    FROM named_city_days WHERE parameter IN ('pm25', 'pm10') GROUP BY ALL
), co AS (
    FROM named_city_days WHERE parameter = 'co'
)
SELECT *, city IN (SELECT city FROM co) AS city_has_co,
       (SELECT max(c.event_date) FROM co c WHERE c.city = d.city AND c.event_date < d.event_date)
           AS last_co_date
FROM dust d ANTI JOIN co USING (event_date, city)
