SELECT 'usage_logs' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 90 DAY) AS rows_after FROM usage_logs
UNION ALL SELECT 'error_logs', count(*), count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 30 DAY) FROM error_logs
UNION ALL SELECT 'moderation_logs', count(*), count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
       - CASE WHEN flagged THEN INTERVAL 180 DAY ELSE INTERVAL 3 DAY END) FROM moderation_logs
