-- uses: identified_measurements
SELECT * EXCLUDE (id_text) FROM identified_measurements
