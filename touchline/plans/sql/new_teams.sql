-- First (id, name) pair per team id in arrival order, home before away, for ids not stored.
WITH pairs AS (
  SELECT call_id, position, 0 AS side, home_team_id AS team_id, home_team AS team_name FROM fixture_feed
  UNION ALL SELECT call_id, position, 1, away_team_id, away_team FROM fixture_feed),
firsts AS (
  SELECT team_id, team_name,
         row_number() OVER (PARTITION BY team_id ORDER BY call_id, position, side) AS rn
  FROM pairs WHERE team_id IS NOT NULL AND team_name IS NOT NULL)
SELECT team_id, team_name FROM firsts
WHERE rn = 1 AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)
