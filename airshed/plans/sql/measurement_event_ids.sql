-- uses: identified_measurements
SELECT event_id, id_text, kafka_partition, kafka_offset FROM identified_measurements
