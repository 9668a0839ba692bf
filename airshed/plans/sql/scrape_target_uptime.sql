-- uses: rejected_scrape_lines
WITH checked AS (
    SELECT *, body IS NOT NULL
              AND scrape_id NOT IN (SELECT scrape_id FROM rejected_scrape_lines) AS up
    FROM metric_scrapes
)
SELECT deployment_id, job, target, count(*) AS scrapes, count(*) FILTER (up) AS up_scrapes,
       avg(up::INT) AS up_ratio, last(up ORDER BY scraped_at, scrape_id) AS up_now,
       max(scraped_at) FILTER (up) AS last_up_at
FROM checked
GROUP BY ALL
