WITH days AS (
    SELECT event_date, city, parameter, unit, max(max_value) AS peak,
           sum(sample_count)::BIGINT AS samples,
           timezone('UTC', max(last_measurement_time)) AS latest
    FROM curated_partials GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY peak DESC, event_date, city NULLS FIRST, parameter, unit NULLS FIRST
       )::INT AS row_pos,
       event_date::VARCHAR AS event_date, city, parameter, unit, peak, samples,
       replace(strftime(latest, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS last_time
FROM days
QUALIFY row_pos <= 500
