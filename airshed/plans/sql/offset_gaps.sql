SELECT msg_partition AS kafka_partition, lag(msg_offset) OVER w + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       lag(msg_timestamp) OVER w AS before_timestamp, msg_timestamp AS after_timestamp
FROM topic_messages
WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
