-- uses: scraped_lines
WITH samples AS (
    SELECT *, regexp_extract_all(line, '\w+="([^"\\]|\\.)*"') AS pairs
    FROM scraped_lines WHERE is_sample
), labelled AS (
    SELECT scrape_id, line_no,
           string_agg(pair, ',' ORDER BY split_part(pair, '=', 1), place) AS labels
    FROM (SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM samples)
    GROUP BY ALL
)
SELECT scrape_id, line_no, deployment_id, job, target, regexp_extract(line, '^[\w:]+') AS metric,
       coalesce(labels, '') AS labels, scraped_at AS sampled_at,
       regexp_extract(line, '[^ \t]+$')::DOUBLE AS value
FROM samples LEFT JOIN labelled USING (scrape_id, line_no)
