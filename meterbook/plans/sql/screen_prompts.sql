WITH h AS (SELECT id, flagged, sha256('text:' || input_excerpt) AS hash FROM moderation_logs)
SELECT id, hash, hash IN (SELECT hash FROM h WHERE flagged AND hash IS NOT NULL) AS known_bad,
       (('x' || substr(hash, 1, 4))::BIT::INTEGER % 100) < 20 AS sampled
FROM h
