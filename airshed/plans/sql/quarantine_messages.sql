-- uses: json_messages, processed_zone
SELECT kafka_partition, kafka_offset, kafka_timestamp,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[\s\v\x85\pZ]*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN len(json_extract(doc, '$.result.measurements[*]')) = 0 THEN 'no_measurements'
            ELSE 'no_valid_measurement' END AS reason,
       payload
FROM json_messages ANTI JOIN processed_zone USING (kafka_partition, kafka_offset)
