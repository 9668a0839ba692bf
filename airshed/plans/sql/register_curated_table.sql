SELECT 'snapshot_date=' || snapshot_date AS partition_spec, count(*) AS row_count,
       min(event_date) AS first_event_date, max(event_date) AS last_event_date
FROM curated_partials
GROUP BY ALL
