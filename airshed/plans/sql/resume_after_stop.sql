-- uses: raw_zone, processed_zone
WITH yields AS (
    SELECT kafka_partition, kafka_offset, count(*) AS measurements FROM processed_zone GROUP BY ALL
)
SELECT kafka_partition,
       ingested_at + to_hours((kafka_timestamp >= '2025-06-01 12:00:00Z')::INT) AS ingested_at,
       count(*) AS raw_rows, coalesce(sum(measurements), 0)::BIGINT AS processed_rows,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM raw_zone LEFT JOIN yields USING (kafka_partition, kafka_offset)
GROUP BY 1, 2
