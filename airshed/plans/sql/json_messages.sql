-- uses: raw_zone
SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
FROM raw_zone
