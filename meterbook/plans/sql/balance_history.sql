WITH ev AS (
    SELECT user_id, 'topup' AS kind, id AS source_id, coalesce(paid_at, created_at) AS event_time, amount::DECIMAL(38,8) AS amount
    FROM payment_orders WHERE status = 'COMPLETED' AND order_type = 'balance'
    UNION ALL SELECT user_id, 'rebate_transfer', id, created_at, amount FROM affiliate_ledger WHERE action = 'transfer'
)
SELECT e.*, coalesce((SELECT sum(amount) FROM ev x WHERE x.user_id = e.user_id AND x.kind = 'topup' AND x.amount > 0), 0) AS total_recharged
FROM ev e
