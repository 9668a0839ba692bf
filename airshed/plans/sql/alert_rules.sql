SELECT *, 'ingestion' AS service
FROM (VALUES
    ('no_successful_run', 'ingestion_last_success_timestamp_seconds', 600, 'critical',
     'The poller last succeeded more than 90 minutes ago',
     'For 10 minutes, the newest successful run has been over 90 minutes old.'),
    ('consecutive_failures', 'ingestion_consecutive_failures', 300, 'warning',
     'The poller''s last three or more runs all failed',
     'For 5 minutes, the streak of failed runs has stood at 3 or above.'),
    ('publish_error_rate', 'ingestion_publish_errors_total', 900, 'warning',
     'Publishing to the topic keeps failing',
     'For 15 minutes, the 15-minute rate of failed publishes has topped 3 a minute.'),
    ('run_error_rate', 'ingestion_run_errors_total', 900, 'warning',
     'The poller''s runs fail too often',
     'For 15 minutes, the 30-minute rate of failed runs has topped 36 an hour.')
) AS rules (rule, metric, hold_s, severity, summary, description)
