WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), vals AS (
    SELECT 'duration' AS metric, model, duration_ms AS v FROM accepted WHERE duration_ms IS NOT NULL
    UNION ALL SELECT 'ttft', model, first_token_ms FROM accepted WHERE first_token_ms IS NOT NULL
)
SELECT metric, model, count(*) AS n,
       CAST(round(quantile_cont(v, 0.5)) AS BIGINT) AS p50, CAST(round(quantile_cont(v, 0.9)) AS BIGINT) AS p90,
       CAST(round(quantile_cont(v, 0.95)) AS BIGINT) AS p95, CAST(round(quantile_cont(v, 0.99)) AS BIGINT) AS p99,
       CAST(round(avg(v)) AS BIGINT) AS avg, max(v)::BIGINT AS max
FROM vals GROUP BY GROUPING SETS ((metric, model), (metric))
