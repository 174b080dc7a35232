WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), agg AS (
    SELECT group_id, user_id, count(*) AS requests, sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) AS tokens,
           sum(actual_cost) AS actual_cost
    FROM accepted WHERE group_id IS NOT NULL GROUP BY group_id, user_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY actual_cost DESC, requests DESC, user_id ASC) AS rnk FROM agg
)
SELECT r.group_id, r.user_id, u.email, r.requests, r.tokens, r.actual_cost, CAST(r.rnk AS INTEGER) AS rank
FROM ranked r LEFT JOIN app_users u ON u.id = r.user_id WHERE r.rnk <= 10
