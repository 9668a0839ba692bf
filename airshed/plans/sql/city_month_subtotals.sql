-- uses: merge_curated_partials
SELECT ['city_month', 'city', 'month', 'all'][grouping(city, month_start) + 1] AS grain,
       parameter, unit, city, month_start, weighted_avg(avg_value, sample_count) AS avg_value,
       max(max_value) AS max_value, sum(sample_count)::BIGINT AS sample_count
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM merge_curated_partials)
GROUP BY parameter, unit, CUBE (city, month_start)
