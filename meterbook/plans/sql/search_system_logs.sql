WITH parsed AS (
  SELECT id, logged_at, message, component, fields, lower(trim(level, E' \t\r\n\f\v')) AS level, CASE WHEN json_valid(fields) THEN CAST(fields AS JSON) END AS f
  FROM system_events QUALIFY row_number() OVER (PARTITION BY id) = 1
), found AS (
  SELECT id, logged_at,
    coalesce(nullif(trim(f->>'$.component', E' \t\r\n\f\v'), ''), nullif(trim(component, E' \t\r\n\f\v'), ''), 'app') AS component
  FROM parsed
  WHERE level = 'error' AND logged_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND logged_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    AND (contains(lower(coalesce(message, '')), 'cobalt') OR contains(lower(coalesce(CAST(f AS VARCHAR), '')), 'cobalt'))
), placed AS (
  SELECT row_number() OVER (ORDER BY logged_at DESC, id DESC) AS position, id, logged_at, component, count(*) OVER () AS matches FROM found
)
SELECT * FROM placed WHERE position <= 50
