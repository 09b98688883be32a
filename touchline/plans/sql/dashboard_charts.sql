-- Points of the team ranking, match comparison and team comparison charts.
WITH long_teams AS (
  SELECT team_name, unnest(['avg_possession', 'avg_shots', 'avg_shots_on_target', 'avg_corners', 'avg_passes_accurate', 'avg_pass_accuracy']) AS metric,
         unnest([avg_possession, avg_shots, avg_shots_on_target, avg_corners, avg_passes_accurate, avg_pass_accuracy]) AS value
  FROM team_stats),
long_matches AS (
  SELECT match_id, 'home' AS side, home_team AS team_name, unnest(['possession', 'shots_total', 'shots_on_target', 'corners', 'yellow_cards']) AS metric,
         unnest([1, 2, 3, 4, 5]) AS position,
         unnest([home_possession, home_shots_total, home_shots_on_target, home_corners, home_yellow_cards]) AS value
  FROM match_details
  UNION ALL
  SELECT match_id, 'away', away_team, unnest(['possession', 'shots_total', 'shots_on_target', 'corners', 'yellow_cards']), unnest([1, 2, 3, 4, 5]),
         unnest([away_possession, away_shots_total, away_shots_on_target, away_corners, away_yellow_cards])
  FROM match_details),
pair AS (
  SELECT 'a' AS side, min(team_name) AS team_name FROM team_stats
  UNION ALL SELECT 'b', max(team_name) FROM team_stats)
SELECT 'team' AS chart, metric, NULL AS match_id, NULL AS side,
       row_number() OVER (PARTITION BY metric ORDER BY value NULLS LAST, team_name) AS position, team_name, value
FROM long_teams
UNION ALL SELECT 'match', metric, match_id, side, position, team_name, value FROM long_matches
UNION ALL
SELECT 'comparison', unnest(['avg_possession', 'avg_shots', 'avg_shots_on_target', 'avg_corners', 'avg_pass_accuracy']), NULL, side, unnest([1, 2, 3, 4, 5]), team_name,
       unnest([avg_possession, avg_shots, avg_shots_on_target, avg_corners, avg_pass_accuracy])
FROM pair JOIN team_stats USING (team_name)
