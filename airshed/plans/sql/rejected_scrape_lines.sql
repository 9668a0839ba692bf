-- uses: scraped_lines
SELECT scrape_id, line_no, deployment_id, job, target, scraped_at, line
FROM scraped_lines
WHERE NOT is_sample
