SELECT id, created_at FROM usage_logs
WHERE NOT coalesce(created_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-02-08 00:00:00+00' AND account_id = 7, false)
