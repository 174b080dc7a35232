WITH lu AS (SELECT * FROM app_users WHERE deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'),
     lk AS (SELECT * FROM api_keys WHERE deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'),
     la AS (SELECT * FROM upstream_accounts WHERE deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-03-31 00:00:00+00')
SELECT 'users' AS metric, 'all' AS label, count(*) AS n FROM lu
UNION ALL SELECT 'new_users', 'all', count(*) FROM lu WHERE created_at >= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-31 00:00:00+00'
UNION ALL SELECT 'active_keys', 'all', count(*) FROM lk WHERE status = 'active'
UNION ALL SELECT 'accounts_by_status', status, count(*) FROM la GROUP BY status
UNION ALL SELECT 'accounts_by_platform', platform, count(*) FROM la GROUP BY platform
UNION ALL SELECT 'accounts_by_group', CAST(g AS VARCHAR), count(*) FROM (SELECT DISTINCT id, unnest(group_ids) AS g FROM la) GROUP BY g
