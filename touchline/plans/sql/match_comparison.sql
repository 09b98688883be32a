-- Both sides of each detailed match over five metrics, long form.
SELECT match_id, side, team_name, metric_order, metric, CAST(value AS DECIMAL(7,2)) AS value FROM (
  SELECT match_id, 'home' AS side, home_team AS team_name, 1 AS metric_order, 'possession' AS metric, CAST(home_possession AS DECIMAL(7,2)) AS value FROM match_details
  UNION ALL SELECT match_id, 'home', home_team, 2, 'shots_total', home_shots_total FROM match_details
  UNION ALL SELECT match_id, 'home', home_team, 3, 'shots_on_target', home_shots_on_target FROM match_details
  UNION ALL SELECT match_id, 'home', home_team, 4, 'corners', home_corners FROM match_details
  UNION ALL SELECT match_id, 'home', home_team, 5, 'yellow_cards', home_yellow_cards FROM match_details
  UNION ALL SELECT match_id, 'away', away_team, 1, 'possession', away_possession FROM match_details
  UNION ALL SELECT match_id, 'away', away_team, 2, 'shots_total', away_shots_total FROM match_details
  UNION ALL SELECT match_id, 'away', away_team, 3, 'shots_on_target', away_shots_on_target FROM match_details
  UNION ALL SELECT match_id, 'away', away_team, 4, 'corners', away_corners FROM match_details
  UNION ALL SELECT match_id, 'away', away_team, 5, 'yellow_cards', away_yellow_cards FROM match_details)
