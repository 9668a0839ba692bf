SELECT msg_timestamp AS kafka_timestamp, msg_partition AS kafka_partition,
       msg_offset AS kafka_offset, decode(msg_key) AS kafka_key, decode(msg_value) AS payload,
       TIMESTAMPTZ '2025-07-01 00:00:00Z' AS ingested_at
FROM topic_messages
