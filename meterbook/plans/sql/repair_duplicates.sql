WITH ids AS (SELECT DISTINCT id, request_id, api_key_id FROM usage_logs WHERE request_id IS NOT NULL)
SELECT 'usage_logs' AS table_name, id, 'cleared' AS action FROM (
    SELECT id, min(id) OVER (PARTITION BY request_id, api_key_id) AS keep FROM ids) WHERE id <> keep
UNION ALL
SELECT 'affiliate_ledger', id, 'deleted' FROM (
    SELECT id, min(id) OVER (PARTITION BY user_id, source_order_id, amount) AS keep FROM affiliate_ledger
    WHERE action = 'accrue' AND source_order_id IS NOT NULL) WHERE id <> keep
