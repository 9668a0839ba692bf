-- uses: storage_usage
WITH usable AS (
    SELECT deployment_id, used_ratio,
           (epoch_us(probed_at) - epoch_us(max(probed_at) OVER (PARTITION BY deployment_id)))
               / 864e8 AS age
    FROM status_probes JOIN storage_usage USING (probe_id) WHERE used_ratio IS NOT NULL
), lines AS (
    SELECT deployment_id, count(*) AS probes, regr_intercept(used_ratio, age) AS ratio_now,
           regr_slope(used_ratio, age) AS slope
    FROM usable GROUP BY ALL HAVING count(DISTINCT age) >= 3
)
SELECT deployment_id, probes, ratio_now, ratio_now + 7 * slope AS ratio_in_week,
       CASE WHEN round(ratio_now, 6) >= 0.9 THEN 0
            WHEN slope > 0.0001 THEN (0.9 - ratio_now) / slope END AS days_to_limit
FROM lines
