WITH bounded AS (
    SELECT *,
           unnest(['0.10', '0.25', '0.50', '1.00', '2.50', '5.00', '10.00', '30.00', '+Inf']) AS le
    FROM poll_runs
)
SELECT deployment_id, le,
       count(*) FILTER (isfinite(duration_s) AND duration_s <= le::DOUBLE) AS runs
FROM bounded
GROUP BY ALL
