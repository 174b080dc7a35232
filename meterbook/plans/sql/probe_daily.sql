SELECT monitor_id, model, CAST(checked_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS total,
       count(*) FILTER (WHERE status = 'operational') AS operational, count(*) FILTER (WHERE status = 'degraded') AS degraded,
       count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'error') AS error,
       coalesce(sum(latency_ms), 0)::BIGINT AS latency_sum, count(latency_ms) AS latency_count,
       coalesce(sum(ping_latency_ms), 0)::BIGINT AS ping_sum, count(ping_latency_ms) AS ping_count
FROM probe_history GROUP BY 1, 2, 3
