WITH users AS (SELECT DISTINCT id FROM legacy_export WHERE source = 'user'),
channels AS (SELECT DISTINCT id FROM legacy_export WHERE source = 'channel'),
first_pass AS (
  SELECT *, CASE
    WHEN source IS NULL OR source NOT IN ('user', 'token', 'channel', 'log', 'top_up', 'voucher') THEN 'unknown_source'
    WHEN source = 'log' AND type IS DISTINCT FROM 2 THEN 'not_usage'
    WHEN source IN ('token', 'voucher') AND coalesce(key, '') = '' THEN 'no_key'
    WHEN source IN ('token', 'log', 'top_up') AND (user_id IS NULL OR user_id NOT IN (SELECT id FROM users)) THEN 'no_user' END AS reason
  FROM legacy_export
), second_pass AS (
  SELECT *, CASE WHEN reason IS NULL AND source IN ('token', 'voucher')
    AND row_number() OVER (PARTITION BY source, key, reason ORDER BY id) > 1 THEN 'repeated_key' ELSE reason END AS later
  FROM first_pass
), tokens AS (SELECT id FROM second_pass WHERE source = 'token' AND later IS NULL)
SELECT id, source,
  coalesce(later, CASE WHEN source = 'log' AND (token_id IS NULL OR token_id NOT IN (SELECT id FROM tokens)) THEN 'no_token'
    WHEN source = 'log' AND (channel_id IS NULL OR channel_id NOT IN (SELECT id FROM channels)) THEN 'no_channel' ELSE 'kept' END) AS outcome,
  coalesce(CASE WHEN source IN ('user', 'voucher') THEN CAST(quota AS DECIMAL(30, 6)) / 500000 WHEN source = 'log' THEN CAST(abs(quota) AS DECIMAL(30, 6)) / 500000
    WHEN source = 'top_up' THEN CASE WHEN money > 0 THEN money ELSE amount END END, 0) AS amount
FROM second_pass
