WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), by_group AS (
    SELECT 'group' AS scope, a.user_id, a.group_id, date_trunc('minute', a.created_at) AS minute, count(*) AS requests, g.rpm_limit
    FROM accepted a JOIN plan_groups g ON g.id = a.group_id GROUP BY 1, 2, 3, 4, 6
), by_user AS (
    SELECT 'user' AS scope, a.user_id, CAST(NULL AS BIGINT) AS group_id, date_trunc('minute', a.created_at) AS minute, count(*) AS requests, u.rpm_limit
    FROM accepted a JOIN app_users u ON u.id = a.user_id GROUP BY 1, 2, 3, 4, 6
)
SELECT *, requests - rpm_limit AS over FROM (SELECT * FROM by_group UNION ALL SELECT * FROM by_user)
WHERE rpm_limit > 0 AND requests > rpm_limit
