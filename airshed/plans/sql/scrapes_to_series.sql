-- uses: scraped_lines
WITH counted AS (
    FROM metric_scrapes
    QUALIFY scrape_id = max(scrape_id) OVER (PARTITION BY deployment_id, job, target, scraped_at)
), scrapes AS (
    SELECT *, lag(scrape_id) OVER (PARTITION BY deployment_id, job, target ORDER BY scraped_at)
                  AS previous_id,
           body IS NOT NULL
               AND scrape_id NOT IN (SELECT scrape_id FROM scraped_lines WHERE NOT is_sample) AS up,
           [replace(replace(replace(t, '\', '\\'), '"', '\"'), chr(10), '\n')
            FOR t IN [job, target]] AS escaped
    FROM counted
), lines AS (
    SELECT scrape_id, escaped, line_no, line FROM scrapes JOIN scraped_lines USING (scrape_id)
    WHERE up
    UNION ALL SELECT scrape_id, escaped, 0, 'up ' || up::INT FROM scrapes
), paired AS (
    SELECT *, [regexp_replace(p, '^(job|instance)=', 'exported_\1=')
               FOR p IN regexp_extract_all(line, '\w+="([^"\\]|\\.)*"')]
              || ['job="' || escaped[1] || '"', 'instance="' || escaped[2] || '"'] AS pairs
    FROM lines
), labelled AS (
    SELECT scrape_id, line_no, regexp_extract(line, '^[\w:]+') AS metric,
           regexp_extract(line, '[^ \t]+$')::DOUBLE AS value,
           string_agg(pair, ',' ORDER BY split_part(pair, '=', 1), place) AS labels
    FROM (SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM paired)
    GROUP BY ALL
), offered AS (
    FROM labelled
    UNION ALL BY NAME
    SELECT s.scrape_id, metric, labels FROM scrapes s JOIN labelled l ON l.scrape_id = previous_id
)
SELECT deployment_id, metric, labels, scraped_at AS sampled_at, value
FROM offered JOIN scrapes USING (scrape_id)
QUALIFY row_number() OVER (PARTITION BY scrape_id, metric, labels ORDER BY line_no NULLS LAST) = 1
