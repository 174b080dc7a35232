WITH norm AS (
  SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
  SELECT * FROM norm QUALIFY row_number() OVER (PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) = 1
), cohorts AS (SELECT id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS cohort FROM app_users),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM cohorts GROUP BY cohort),
months AS (SELECT unnest(['2025-01', '2025-02', '2025-03']) AS month),
active AS (
  SELECT c.cohort, strftime(a.created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(DISTINCT c.id) AS users, sum(a.actual_cost) AS spend
  FROM accepted a JOIN cohorts c ON c.id = a.user_id GROUP BY 1, 2
), paying AS (
  SELECT c.cohort, strftime(coalesce(o.paid_at, o.created_at) AT TIME ZONE 'UTC', '%Y-%m') AS month, count(DISTINCT c.id) AS users, sum(o.amount) AS paid
  FROM payment_orders o JOIN cohorts c ON c.id = o.user_id WHERE o.status = 'COMPLETED' AND o.amount > 0 GROUP BY 1, 2
)
SELECT s.cohort, m.month, s.cohort_users, coalesce(a.users, 0) AS active_users, coalesce(p.users, 0) AS paying_users,
  round(coalesce(a.users, 0) / s.cohort_users, 4) AS retention, coalesce(a.spend, 0) AS spend, coalesce(p.paid, 0) AS paid
FROM sizes s JOIN months m ON m.month >= s.cohort
LEFT JOIN active a ON a.cohort = s.cohort AND a.month = m.month LEFT JOIN paying p ON p.cohort = s.cohort AND p.month = m.month
