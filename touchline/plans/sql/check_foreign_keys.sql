-- Incoming matches and statistics rows whose team or match has no parent, stored or incoming.
WITH pairs AS (
  SELECT call_id, position, 0 AS side, home_team_id AS team_id, home_team AS team_name FROM fixture_feed
  UNION ALL SELECT call_id, position, 1, away_team_id, away_team FROM fixture_feed),
new_teams AS (
  SELECT team_id FROM (
    SELECT team_id, row_number() OVER (PARTITION BY team_id ORDER BY call_id, position, side) AS rn
    FROM pairs WHERE team_id IS NOT NULL AND team_name IS NOT NULL) f
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = f.team_id)),
new_matches AS (
  SELECT fixture_id AS match_id, home_team_id, away_team_id FROM (
    SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY call_id, position) AS rn
    FROM fixture_feed WHERE fixture_id IS NOT NULL) f
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = f.fixture_id)),
new_stats AS (
  SELECT match_id, team_id FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, team_id ORDER BY call_id, position) AS rn FROM stats_feed) f
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM match_stats s WHERE s.match_id IS NOT DISTINCT FROM f.match_id
                                                            AND s.team_id IS NOT DISTINCT FROM f.team_id)),
team_parents AS (SELECT team_id FROM teams WHERE team_id IS NOT NULL UNION SELECT team_id FROM new_teams),
match_parents AS (SELECT match_id FROM matches WHERE match_id IS NOT NULL UNION SELECT match_id FROM new_matches)
SELECT 'matches' AS table_name, 'home_team_id' AS column_name, match_id AS row_match_id,
       CAST(NULL AS BIGINT) AS row_team_id, home_team_id AS missing_value
FROM new_matches n WHERE home_team_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM team_parents p WHERE p.team_id = n.home_team_id)
UNION ALL
SELECT 'matches', 'away_team_id', match_id, CAST(NULL AS BIGINT), away_team_id
FROM new_matches n WHERE away_team_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM team_parents p WHERE p.team_id = n.away_team_id)
UNION ALL
SELECT 'match_stats', 'team_id', match_id, team_id, team_id
FROM new_stats n WHERE team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM team_parents p WHERE p.team_id = n.team_id)
UNION ALL
SELECT 'match_stats', 'match_id', match_id, team_id, match_id
FROM new_stats n WHERE match_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM match_parents p WHERE p.match_id = n.match_id)
