WITH chosen AS (
    SELECT probe_id,
           list_filter(json_extract(try_cast(storage_body AS JSON), '$.beans[*]'),
                       lambda b: try_cast((b -> '$.CapacityTotal')::VARCHAR AS DOUBLE) > 0)[1]
               AS bean
    FROM status_probes
)
SELECT probe_id,
       if(bean IS NULL, NULL,
          coalesce(try_cast((bean -> '$.CapacityUsed')::VARCHAR AS DOUBLE), 0)) AS used_bytes,
       try_cast((bean -> '$.CapacityTotal')::VARCHAR AS DOUBLE) AS total_bytes,
       used_bytes / total_bytes AS used_ratio,
       printf('%.1fGB/%.1fGB', used_bytes / 2 ** 30, total_bytes / 2 ** 30) AS storage_label
FROM chosen
