WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), ranged AS (
    SELECT *, CAST(created_at AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day FROM accepted
    WHERE created_at AT TIME ZONE 'Asia/Shanghai' >= TIMESTAMP '2025-03-01' AND created_at AT TIME ZONE 'Asia/Shanghai' < TIMESTAMP '2025-04-01'
), top AS (
    SELECT api_key_id FROM ranged GROUP BY api_key_id
    ORDER BY sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) DESC, api_key_id ASC LIMIT 5
)
SELECT api_key_id, day, count(*) AS requests, sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) AS tokens,
       sum(actual_cost) AS actual_cost
FROM ranged WHERE api_key_id IN (SELECT api_key_id FROM top) GROUP BY api_key_id, day
