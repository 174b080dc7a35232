WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), agg AS (
    SELECT user_id,
           sum(actual_cost) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-03-01 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-31 12:00:00+00') AS range_cost,
           sum(actual_cost) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-03-30 16:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-31 12:00:00+00') AS today_cost
    FROM accepted GROUP BY user_id
)
SELECT u.id AS user_id, coalesce(a.range_cost, 0) AS range_cost, coalesce(a.today_cost, 0) AS today_cost
FROM app_users u LEFT JOIN agg a ON a.user_id = u.id
