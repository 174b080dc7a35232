WITH claims AS (
  SELECT 'github' AS provider, github_id AS subject, id FROM legacy_export WHERE source = 'user'
  UNION ALL SELECT 'oidc', oidc_id, id FROM legacy_export WHERE source = 'user'
)
SELECT provider, subject, min(id) AS user_id, count(DISTINCT id) AS claims FROM claims WHERE subject <> '' GROUP BY provider, subject
