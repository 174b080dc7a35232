SELECT 'provider' AS scope, provider_instance_id AS subject, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(amount) AS amount, count(*) AS orders
FROM payment_orders WHERE provider_instance_id IS NOT NULL AND status IN ('PENDING', 'PAID', 'RECHARGING', 'COMPLETED') GROUP BY 2, 3
UNION ALL
SELECT 'user', CAST(user_id AS VARCHAR), CAST(paid_at AT TIME ZONE 'UTC' AS DATE), sum(amount), count(*)
FROM payment_orders WHERE paid_at IS NOT NULL AND status IN ('PAID', 'RECHARGING', 'COMPLETED') GROUP BY 2, 3
UNION ALL
SELECT 'pending', CAST(user_id AS VARCHAR), NULL, NULL, count(*) FROM payment_orders WHERE status = 'PENDING' GROUP BY 2
