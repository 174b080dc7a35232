WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), local AS (
    SELECT *, created_at AT TIME ZONE 'Asia/Shanghai' AS lt FROM accepted
), labelled AS (
    SELECT 'hour' AS granularity, strftime(lt, '%Y-%m-%d %H:00') AS bucket, * FROM local
    UNION ALL SELECT 'day', strftime(lt, '%Y-%m-%d'), * FROM local
    UNION ALL SELECT 'week', printf('%d-W%02d', isoyear(lt), week(lt)), * FROM local
    UNION ALL SELECT 'month', strftime(lt, '%Y-%m'), * FROM local
)
SELECT granularity, bucket, count(*) AS requests, sum(input_tokens::BIGINT) AS input_tokens, sum(output_tokens::BIGINT) AS output_tokens,
       sum(cache_creation_tokens::BIGINT + cache_read_tokens) AS cache_tokens,
       sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) AS tokens,
       sum(total_cost) AS total_cost, sum(actual_cost) AS actual_cost
FROM labelled GROUP BY granularity, bucket
