WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
)
SELECT account_id, CASE WHEN lower(model) LIKE '%flash%' OR lower(model) LIKE '%lite%' THEN 'light' ELSE 'standard' END AS class,
       count(*) AS requests, sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) AS tokens,
       sum(total_cost) AS total_cost,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-03-30 19:59:00+00') AS minute_requests
FROM accepted
WHERE created_at >= (CAST(CAST(TIMESTAMPTZ '2025-03-30 20:00:00+00' AT TIME ZONE 'America/Los_Angeles' AS DATE) AS TIMESTAMP) AT TIME ZONE 'America/Los_Angeles')
  AND created_at < TIMESTAMPTZ '2025-03-30 20:00:00+00'
GROUP BY 1, 2
