WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), e AS (
    SELECT *, coalesce(NULLIF(trim(inbound_endpoint, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), ''), 'unknown') AS ib,
              coalesce(NULLIF(trim(upstream_endpoint, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), ''), 'unknown') AS ub
    FROM accepted
), labelled AS (
    SELECT 'inbound' AS kind, ib AS endpoint, * FROM e
    UNION ALL SELECT 'upstream', ub, * FROM e
    UNION ALL SELECT 'path', ib || ' -> ' || ub, * FROM e
)
SELECT kind, endpoint, count(*) AS requests, sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) AS tokens,
       sum(actual_cost) AS actual_cost
FROM labelled GROUP BY kind, endpoint
