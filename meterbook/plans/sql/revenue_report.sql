WITH revenue AS (
  SELECT *, CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS day FROM payment_orders WHERE status IN ('PAID', 'RECHARGING', 'COMPLETED')
), days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-02', DATE '2025-04-01', INTERVAL 1 DAY) t(d)
), daily AS (
  SELECT d.day, coalesce(sum(r.amount), 0) AS value, count(r.id) AS extra FROM days d LEFT JOIN revenue r ON r.day = d.day GROUP BY d.day
), payers AS (
  SELECT user_id, sum(amount) AS value, count(*) AS extra FROM revenue GROUP BY user_id ORDER BY value DESC, user_id LIMIT 10
)
SELECT 'summary' AS kind, NULL AS key, coalesce(sum(amount), 0) AS value, count(*) AS extra FROM revenue
UNION ALL SELECT 'average', NULL, coalesce(round(sum(amount) / count(*), 2), 0), count(*) FROM revenue
UNION ALL SELECT 'period', NULL, sum(value), CAST(sum(extra) AS BIGINT) FROM daily
UNION ALL SELECT 'today', NULL, value, extra FROM daily WHERE day = DATE '2025-03-31'
UNION ALL SELECT 'pending', NULL, NULL, count(*) FROM payment_orders WHERE status = 'PENDING'
UNION ALL SELECT 'day', strftime(day, '%Y-%m-%d'), value, extra FROM daily
UNION ALL SELECT 'method', payment_type, sum(amount), count(*) FROM revenue GROUP BY payment_type
UNION ALL SELECT 'top_user', CAST(user_id AS VARCHAR), value, extra FROM payers
