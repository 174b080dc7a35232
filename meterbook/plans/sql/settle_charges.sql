WITH charges AS (
    SELECT DISTINCT ON (id) id, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid, api_key_id, created_at,
           (user_id, account_id, subscription_id, model, input_tokens, output_tokens, cache_creation_tokens, cache_read_tokens,
            total_cost, actual_cost)::VARCHAR AS fp
    FROM usage_logs
), firsts AS (
    SELECT *, first_value(id) OVER w AS win_id, first_value(fp) OVER w AS win_fp
    FROM charges WHERE rid IS NOT NULL
    WINDOW w AS (PARTITION BY rid, api_key_id ORDER BY created_at, id)
)
SELECT id, rid AS request_id, api_key_id,
       CASE WHEN id = win_id THEN 'applied' WHEN fp IS NOT DISTINCT FROM win_fp THEN 'duplicate' ELSE 'conflict' END AS status
FROM firsts
UNION ALL
SELECT id, rid, api_key_id, 'rejected' FROM charges WHERE rid IS NULL
