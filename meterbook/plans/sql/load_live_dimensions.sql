SELECT 'app_users' AS table_name, id FROM app_users WHERE deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'
UNION ALL SELECT 'api_keys', id FROM api_keys WHERE deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'
UNION ALL SELECT 'upstream_accounts', id FROM upstream_accounts WHERE deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'
UNION ALL SELECT 'plan_groups', id FROM plan_groups WHERE deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'
UNION ALL SELECT 'user_subscriptions', id FROM user_subscriptions WHERE deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'
