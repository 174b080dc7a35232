WITH attempts AS (SELECT unnest(upstream_errors) AS a FROM error_logs),
hits AS (SELECT a.account_id AS account_id, a.at_unix_ms AS ms FROM attempts WHERE a.upstream_status_code = 529 AND a.account_id IS NOT NULL AND a.at_unix_ms IS NOT NULL),
marked AS (SELECT *, CASE WHEN ms <= lag(ms) OVER (PARTITION BY account_id ORDER BY ms) + 600000 THEN 0 ELSE 1 END AS fresh FROM hits),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY account_id ORDER BY ms RANGE UNBOUNDED PRECEDING) AS outage FROM marked)
SELECT n.account_id, make_timestamptz(min(ms) * 1000) AS started_at, make_timestamptz((max(ms) + 600000) * 1000) AS ended_at, count(*) AS overloads,
  (max(ms) + 600000 - min(ms)) / 60000.0 * any_value(u.concurrency) AS lost_slot_minutes
FROM numbered n LEFT JOIN upstream_accounts u ON u.id = n.account_id GROUP BY n.account_id, n.outage
