WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY coalesce(city, ''), coalesce(location, ''), parameter, value,
                     measurement_time, kafka_partition, kafka_offset
        ORDER BY ingested_at, event_date) = 1 AS kept
    FROM archived_measurements
)
SELECT event_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       max(ingested_at) FILTER (kept) AS last_ingested_at
FROM numbered
GROUP BY ALL
