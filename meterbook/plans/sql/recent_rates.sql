WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), recent AS (
    SELECT * FROM accepted WHERE created_at >= TIMESTAMPTZ '2025-03-31 11:55:00+00' AND created_at < TIMESTAMPTZ '2025-03-31 12:00:00+00'
)
SELECT 'all' AS scope, CAST(NULL AS BIGINT) AS api_key_id, count(*) // 5 AS rpm,
       coalesce(sum(input_tokens::BIGINT + output_tokens), 0) // 5 AS tpm FROM recent
UNION ALL
SELECT 'key', api_key_id, count(*) // 5, sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) // 5
FROM recent GROUP BY api_key_id
