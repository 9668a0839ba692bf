-- uses: merge_curated_partials
SELECT * FROM merge_curated_partials WHERE city IS NOT NULL
