SELECT u.id AS user_id, max(l.created_at) AS last_used_at
FROM app_users u LEFT JOIN usage_logs l ON l.user_id = u.id
GROUP BY u.id
