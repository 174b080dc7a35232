SELECT monitor_id, model, CAST(pos AS INTEGER) AS position, id, status, latency_ms, checked_at FROM (
    SELECT *, row_number() OVER (PARTITION BY monitor_id, model ORDER BY checked_at DESC, id DESC) AS pos FROM probe_history
) WHERE pos <= 5
