-- First listing of each fixture id not stored.
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY call_id, position) AS rn
  FROM fixture_feed WHERE fixture_id IS NOT NULL)
SELECT fixture_id AS match_id, kickoff, status, round, season, home_team_id, away_team_id, home_goals, away_goals
FROM firsts
WHERE rn = 1 AND fixture_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
