WITH w(days) AS (VALUES (7), (15), (30))
SELECT p.monitor_id, p.model, CAST(w.days AS INTEGER) AS days, count(*) AS total,
       count(*) FILTER (WHERE status IN ('operational', 'degraded')) AS up,
       round(count(*) FILTER (WHERE status IN ('operational', 'degraded')) * 100.0 / count(*), 2) AS availability,
       CAST(trunc(avg(latency_ms)) AS BIGINT) AS avg_latency_ms
FROM probe_history p JOIN w ON p.checked_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - to_days(w.days)
     AND p.checked_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY 1, 2, 3
