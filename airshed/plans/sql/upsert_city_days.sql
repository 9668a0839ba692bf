-- uses: merge_curated_partials, daily_city_rollup
SELECT event_date, city, parameter, unit,
       weighted_avg(avg_value, sample_count) AS avg_value, max(max_value) AS max_value,
       min(min_value) AS min_value, sum(sample_count)::BIGINT AS sample_count,
       max(last_measurement_time) AS last_measurement_time,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN count(partials) = 1 THEN 'kept'
            ELSE 'inserted' END AS change
FROM (FROM merge_curated_partials UNION ALL BY NAME FROM daily_city_rollup)
GROUP BY ALL
