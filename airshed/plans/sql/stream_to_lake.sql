-- uses: daily_city_rollup
SELECT * FROM daily_city_rollup
