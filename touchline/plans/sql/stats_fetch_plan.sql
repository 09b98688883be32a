-- Fixture ids whose latest listing is FT and whose statistics are not collected (a NULL id is one group).
WITH latest AS (
  SELECT fixture_id, status, row_number() OVER (PARTITION BY fixture_id ORDER BY call_id DESC, position DESC) AS rn
  FROM fixture_feed),
collected AS (
  SELECT m.match_id FROM matches m WHERE EXISTS (SELECT 1 FROM match_stats s WHERE s.match_id = m.match_id))
SELECT l.fixture_id AS match_id FROM latest l
WHERE l.rn = 1 AND l.status = 'FT'
  AND NOT EXISTS (SELECT 1 FROM collected c WHERE c.match_id = l.fixture_id)
