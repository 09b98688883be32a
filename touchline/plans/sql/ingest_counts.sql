-- One-row summary: listings seen, matches collected, fixtures pending, pending ones now fetched.
WITH latest AS (
  SELECT fixture_id, status, row_number() OVER (PARTITION BY fixture_id ORDER BY call_id DESC, position DESC) AS rn
  FROM fixture_feed),
collected AS (
  SELECT m.match_id FROM matches m WHERE EXISTS (SELECT 1 FROM match_stats s WHERE s.match_id = m.match_id)),
pending AS (
  SELECT l.fixture_id AS match_id FROM latest l
  WHERE l.rn = 1 AND l.status = 'FT' AND NOT EXISTS (SELECT 1 FROM collected c WHERE c.match_id = l.fixture_id)),
fetched AS (
  SELECT DISTINCT match_id FROM stat_calls
  WHERE match_id IS NOT NULL AND http_status = 200
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    AND CASE WHEN json_type(body, '$.response') = 'ARRAY' THEN json_array_length(body, '$.response') > 0 ELSE false END)
SELECT CAST((SELECT count(*) FROM fixture_feed) AS BIGINT) AS fixtures_seen,
       CAST((SELECT count(*) FROM collected) AS BIGINT) AS already_collected,
       CAST((SELECT count(*) FROM pending) AS BIGINT) AS pending,
       CAST((SELECT count(DISTINCT p.match_id) FROM pending p JOIN fetched f ON p.match_id = f.match_id) AS BIGINT) AS newly_collected
