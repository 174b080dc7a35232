WITH errors AS (
  SELECT id, coalesce(upstream_status_code, status_code) AS status, lower(platform) AS platform, lower(coalesce(error_body, '')) AS body FROM error_logs
), rules AS (
  SELECT *, len(coalesce(error_codes, [])) > 0 AS coded, len(coalesce(keywords, [])) > 0 AS worded,
    len(coalesce(platforms, [])) = 0 AS anywhere, list_transform(platforms, lambda p: lower(p)) AS places
  FROM error_rules WHERE enabled
), pairs AS (
  SELECT e.id, r.*, coalesce(list_contains(r.error_codes, e.status), false) AS code_hit,
    len(list_filter(coalesce(r.keywords, []), lambda k: contains(e.body, lower(k)))) > 0 AS word_hit
  FROM errors e JOIN rules r ON r.anywhere OR list_contains(r.places, e.platform)
), best AS (
  SELECT id, rule_id, response_code, skip_monitoring, row_number() OVER (PARTITION BY id ORDER BY priority, rule_id) AS place FROM pairs
  WHERE CASE WHEN match_mode = 'all' THEN (coded OR worded) AND (code_hit OR NOT coded) AND (word_hit OR NOT worded) ELSE code_hit OR word_hit END
)
SELECT e.id, b.rule_id, coalesce(b.response_code, e.status) AS returned_status, coalesce(b.skip_monitoring, false) AS skip_monitoring
FROM errors e LEFT JOIN best b ON b.id = e.id AND b.place = 1
