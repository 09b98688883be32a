-- The seventeen data checks over the staged views and marts.
WITH
staged_matches AS (SELECT * FROM matches WHERE status = 'FT'),
u AS (
  SELECT 'staged_teams' AS model, 'team_id' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT team_id FROM teams WHERE team_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'staged_teams', 'team_id', 'not_null', (SELECT count(*) FROM teams WHERE team_id IS NULL)
  UNION ALL SELECT 'staged_teams', 'team_name', 'not_null', (SELECT count(*) FROM teams WHERE team_name IS NULL)
  UNION ALL SELECT 'staged_matches', 'match_id', 'unique',
         (SELECT count(*) FROM (SELECT match_id FROM staged_matches WHERE match_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'staged_matches', 'match_id', 'not_null', (SELECT count(*) FROM staged_matches WHERE match_id IS NULL)
  UNION ALL SELECT 'staged_matches', 'home_team_id', 'not_null', (SELECT count(*) FROM staged_matches WHERE home_team_id IS NULL)
  UNION ALL SELECT 'staged_matches', 'away_team_id', 'not_null', (SELECT count(*) FROM staged_matches WHERE away_team_id IS NULL)
  UNION ALL SELECT 'staged_matches', 'status', 'accepted_values',
         (SELECT count(DISTINCT status) FROM staged_matches WHERE status IS NOT NULL AND status NOT IN ('FT'))
  UNION ALL SELECT 'staged_match_stats', 'match_id', 'not_null', (SELECT count(*) FROM match_stats WHERE match_id IS NULL)
  UNION ALL SELECT 'staged_match_stats', 'team_id', 'not_null', (SELECT count(*) FROM match_stats WHERE team_id IS NULL)
  UNION ALL SELECT 'match_results', 'match_id', 'unique',
         (SELECT count(*) FROM (SELECT match_id FROM match_results WHERE match_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'match_results', 'match_id', 'not_null', (SELECT count(*) FROM match_results WHERE match_id IS NULL)
  UNION ALL SELECT 'match_results', 'winner', 'not_null', (SELECT count(*) FROM match_results WHERE winner IS NULL)
  UNION ALL SELECT 'team_stats', 'team_name', 'unique',
         (SELECT count(*) FROM (SELECT team_name FROM team_stats WHERE team_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'team_stats', 'team_name', 'not_null', (SELECT count(*) FROM team_stats WHERE team_name IS NULL)
  UNION ALL SELECT 'match_details', 'match_id', 'unique',
         (SELECT count(*) FROM (SELECT match_id FROM match_details WHERE match_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'match_details', 'match_id', 'not_null', (SELECT count(*) FROM match_details WHERE match_id IS NULL))
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM u
