WITH spans AS (
    SELECT deployment_id, ceil(epoch(min(finished_at)) / 15)::BIGINT * 15 AS first_tick,
           (SELECT floor(epoch(max(finished_at)) / 15)::BIGINT * 15 FROM poll_runs) AS last_tick
    FROM poll_runs GROUP BY deployment_id
), ticks AS (
    SELECT *, unnest(generate_series(first_tick, last_tick, 15)) AS tick FROM spans
), overdue AS (
    SELECT t.*, tick - 15 * row_number() OVER (PARTITION BY t.deployment_id ORDER BY tick) AS spell
    FROM ticks t
    ASOF LEFT JOIN (FROM poll_runs WHERE succeeded) r
        ON r.deployment_id = t.deployment_id AND finished_at <= to_timestamp(tick)
    WHERE tick - coalesce(floor(epoch(finished_at)), 0) > 5400
)
SELECT deployment_id, to_timestamp(min(tick)) AS pending_at,
       to_timestamp(if(min(tick) + 600 <= max(tick), min(tick) + 600, NULL)) AS firing_at,
       to_timestamp(if(max(tick) < last_tick, max(tick) + 15, NULL)) AS resolved_at
FROM overdue
GROUP BY deployment_id, spell, last_tick
