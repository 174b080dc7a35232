WITH norm AS (
  SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
  SELECT * FROM norm QUALIFY row_number() OVER (PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) = 1
), served AS (
  SELECT account_id, count(*) AS requests, quantile_cont(duration_ms, 0.95) AS p95, sum(actual_cost) AS revenue,
    sum(coalesce(account_stats_cost, total_cost) * coalesce(account_rate_multiplier, 1)) AS cost
  FROM accepted GROUP BY account_id
), attempts AS (
  SELECT unnest(upstream_errors) AS a FROM error_logs
), failed AS (
  SELECT a.account_id AS account_id, count(*) AS tries,
    count(*) FILTER (split_part(a.kind, ':', 1) IN ('failover', 'retry_exhausted_failover', 'failover_on_400')) AS failovers
  FROM attempts WHERE a.account_id IS NOT NULL GROUP BY 1
), ids AS (
  SELECT id FROM upstream_accounts UNION SELECT account_id FROM served UNION SELECT account_id FROM failed
)
SELECT i.id AS account_id, u.platform, coalesce(s.requests, 0) AS requests, coalesce(f.tries, 0) AS failed_attempts, coalesce(f.failovers, 0) AS failovers,
  coalesce(round(coalesce(f.tries, 0) / nullif(coalesce(f.tries, 0) + coalesce(s.requests, 0), 0), 4), 0) AS failure_rate, s.p95 AS duration_p95,
  coalesce(s.revenue, 0) AS revenue, coalesce(s.cost, 0) AS supplier_cost, coalesce(s.revenue - s.cost, 0) AS margin
FROM ids i LEFT JOIN upstream_accounts u ON u.id = i.id LEFT JOIN served s ON s.account_id = i.id LEFT JOIN failed f ON f.account_id = i.id
