WITH norm AS (
    SELECT *, NULLIF(trim(request_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS rid FROM usage_logs
), accepted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY rid, api_key_id, CASE WHEN rid IS NULL THEN id END ORDER BY created_at, id) AS rn
        FROM norm n) WHERE rn = 1
), bins(bin, bin_order) AS (
    VALUES ('0-100', 1), ('100-200', 2), ('200-500', 3), ('500-1000', 4), ('1000-2000', 5), ('2000+', 6)
), binned AS (
    SELECT CASE WHEN duration_ms < 100 THEN 1 WHEN duration_ms < 200 THEN 2 WHEN duration_ms < 500 THEN 3
                WHEN duration_ms < 1000 THEN 4 WHEN duration_ms < 2000 THEN 5 ELSE 6 END AS bin_order
    FROM accepted WHERE duration_ms IS NOT NULL
)
SELECT b.bin, CAST(b.bin_order AS INTEGER) AS bin_order, count(x.bin_order) AS count
FROM bins b LEFT JOIN binned x ON x.bin_order = b.bin_order GROUP BY b.bin, b.bin_order
