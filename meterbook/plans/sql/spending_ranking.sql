WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), per_user AS (
    SELECT user_id,
           CAST(sum(actual_cost) AS DECIMAL(38,10)) AS actual_cost,
           count(*) AS requests,
           sum(CAST(input_tokens AS BIGINT) + output_tokens + cache_creation_tokens + cache_read_tokens) AS tokens
    FROM accepted
    WHERE created_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    GROUP BY user_id
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY actual_cost DESC, tokens DESC, user_id ASC) AS rnk FROM per_user
)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.user_id, u.email, r.actual_cost, r.requests, r.tokens,
       (SELECT CAST(sum(actual_cost) AS DECIMAL(38,10)) FROM per_user) AS total_actual_cost,
       (SELECT sum(requests) FROM per_user) AS total_requests,
       (SELECT sum(tokens) FROM per_user) AS total_tokens
FROM ranked r LEFT JOIN app_users u ON u.id = r.user_id
WHERE r.rnk <= 12
