SELECT 'user_subscriptions' AS table_name, id, 'expired' AS new_status FROM user_subscriptions
WHERE status = 'active' AND expires_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND (deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-03-01 00:00:00+00')
UNION ALL SELECT 'payment_orders', id, 'EXPIRED' FROM payment_orders WHERE status = 'PENDING' AND expires_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
UNION ALL SELECT 'upstream_accounts', id, 'paused' FROM upstream_accounts
WHERE auto_pause_on_expired AND schedulable AND expires_at IS NOT NULL AND expires_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND (deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-03-01 00:00:00+00')
