WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), named AS (
    SELECT *, coalesce(NULLIF(trim(requested_model, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), ''), model) AS req FROM accepted
), both_names AS (
    SELECT *, coalesce(NULLIF(trim(upstream_model, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), ''), req) AS up FROM named
), labelled AS (
    SELECT 'requested' AS source, req AS name, * FROM both_names
    UNION ALL SELECT 'upstream', up, * FROM both_names
    UNION ALL SELECT 'mapping', req || ' -> ' || up, * FROM both_names
), agg AS (
    SELECT source, name, count(*) AS requests, sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) AS tokens,
           sum(total_cost) AS total_cost, sum(actual_cost) AS actual_cost
    FROM labelled GROUP BY source, name
)
SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY tokens DESC, name ASC) AS INTEGER) AS rank FROM agg
