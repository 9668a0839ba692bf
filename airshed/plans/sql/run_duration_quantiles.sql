-- uses: scrape_to_samples
WITH buckets AS (
    SELECT scrape_id, value, regexp_extract(labels, '^le="([^"]*)"$', 1) AS le,
           try_cast(le AS DOUBLE) AS bound, lag(bound, 1, 0) OVER w AS lower_bound,
           lag(value, 1, 0) OVER w AS lower_count
    FROM scrape_to_samples
    WHERE metric = 'ingestion_run_duration_seconds_bucket'
    WINDOW w AS (PARTITION BY scrape_id ORDER BY bound)
), ranks AS (
    SELECT scrape_id, max(value) AS runs, unnest([50, 90, 99]) AS "percent"
    FROM buckets GROUP BY scrape_id
    HAVING runs > 0 AND bool_and(isfinite(value) AND value >= lower_count)
       AND list(le ORDER BY bound)
           = ['0.10', '0.25', '0.50', '1.00', '2.50', '5.00', '10.00', '30.00', '+Inf']
)
SELECT scrape_id, "percent", runs,
       if(le = '+Inf', 30, lower_bound + (bound - lower_bound)
           * (runs * "percent" / 100 - lower_count) / (value - lower_count)) AS duration_s
FROM ranks JOIN buckets USING (scrape_id)
WHERE value >= runs * "percent" / 100
QUALIFY bound = min(bound) OVER (PARTITION BY scrape_id, "percent")
