WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
)
SELECT CASE WHEN grouping(user_id, api_key_id, account_id, model) = 15 THEN 'all'
            WHEN grouping(user_id, api_key_id, account_id, model) = 7 THEN 'user'
            WHEN grouping(user_id, api_key_id, account_id, model) = 11 THEN 'key'
            WHEN grouping(user_id, api_key_id, account_id, model) = 13 THEN 'account' ELSE 'model' END AS dim,
       coalesce(user_id, api_key_id, account_id) AS value,
       model AS value_text,
       count(*) AS requests,
       sum(input_tokens::BIGINT) AS input_tokens, sum(output_tokens::BIGINT) AS output_tokens,
       sum(cache_creation_tokens::BIGINT) AS cache_creation_tokens, sum(cache_read_tokens::BIGINT) AS cache_read_tokens,
       sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) AS tokens,
       sum(total_cost) AS total_cost, sum(actual_cost) AS actual_cost,
       sum(coalesce(account_stats_cost, total_cost) * coalesce(account_rate_multiplier, 1)) AS account_cost,
       avg(duration_ms) AS avg_duration_ms
FROM accepted
GROUP BY GROUPING SETS ((), (user_id), (api_key_id), (account_id), (model))
