-- Constraint violations of what a load of all calls would insert.
WITH pairs AS (
  SELECT call_id, position, 0 AS side, home_team_id AS team_id, home_team AS team_name FROM fixture_feed
  UNION ALL SELECT call_id, position, 1, away_team_id, away_team FROM fixture_feed),
new_teams AS (
  SELECT team_id, team_name, call_id, position FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY call_id, position, side) AS rn
    FROM pairs WHERE team_id IS NOT NULL AND team_name IS NOT NULL) f
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = f.team_id)),
new_matches AS (
  SELECT fixture_id AS match_id, status, round, call_id, position FROM (
    SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY call_id, position) AS rn
    FROM fixture_feed WHERE fixture_id IS NOT NULL) f
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = f.fixture_id)),
new_stats AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, team_id ORDER BY call_id, position) AS rn FROM stats_feed) f
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM match_stats s WHERE s.match_id IS NOT DISTINCT FROM f.match_id
                                                            AND s.team_id IS NOT DISTINCT FROM f.team_id)),
holders AS (SELECT team_id, team_name FROM teams UNION ALL SELECT team_id, team_name FROM new_teams)
SELECT 'matches' AS table_name, 'null_key' AS rule, call_id, position, CAST(NULL AS BIGINT) AS team_id,
       CAST(NULL AS BIGINT) AS match_id
FROM fixture_feed WHERE fixture_id IS NULL
UNION ALL
SELECT 'match_stats', 'null_key', call_id, position, team_id, CAST(NULL AS BIGINT) FROM stats_feed WHERE match_id IS NULL
UNION ALL
SELECT 'teams', 'name_on_two_ids', call_id, position, team_id, CAST(NULL AS BIGINT)
FROM new_teams n WHERE EXISTS (SELECT 1 FROM holders h WHERE h.team_name = n.team_name AND h.team_id <> n.team_id)
UNION ALL
SELECT 'teams', 'too_long', call_id, position, team_id, CAST(NULL AS BIGINT) FROM new_teams WHERE length(team_name) > 150
UNION ALL
SELECT 'matches', 'too_long', call_id, position, CAST(NULL AS BIGINT), match_id
FROM new_matches WHERE length(status) > 10 OR length(round) > 50
UNION ALL
SELECT 'match_stats', 'bad_value', call_id, position, team_id, match_id FROM new_stats WHERE len(unconvertible) > 0
