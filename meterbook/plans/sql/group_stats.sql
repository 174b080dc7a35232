WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), agg AS (
    SELECT coalesce(group_id, 0) AS group_id, count(*) AS requests,
           sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) AS tokens,
           sum(actual_cost) AS actual_cost,
           coalesce(sum(actual_cost) FILTER (WHERE CAST(created_at AT TIME ZONE 'Asia/Shanghai' AS DATE) = DATE '2025-03-31'), 0) AS today_cost
    FROM accepted GROUP BY 1
), listed AS (
    SELECT id AS group_id, trim(name) AS name FROM plan_groups UNION ALL SELECT 0, NULL
)
SELECT coalesce(l.group_id, a.group_id) AS group_id, l.name, coalesce(a.requests, 0) AS requests, coalesce(a.tokens, 0) AS tokens,
       coalesce(a.actual_cost, 0) AS actual_cost, coalesce(a.today_cost, 0) AS today_cost
FROM listed l FULL OUTER JOIN agg a ON a.group_id = l.group_id
