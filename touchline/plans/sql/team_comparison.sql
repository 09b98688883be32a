-- The first and last team names compared over five overall means.
WITH slots AS (SELECT 'a' AS slot, min(team_name) AS team_name FROM team_stats
               UNION ALL SELECT 'b', max(team_name) FROM team_stats),
chosen AS (SELECT s.slot, t.* FROM slots s JOIN team_stats t ON s.team_name = t.team_name)
SELECT slot, team_name, 1 AS metric_order, 'avg_possession' AS metric, avg_possession AS value FROM chosen
UNION ALL SELECT slot, team_name, 2, 'avg_shots', avg_shots FROM chosen
UNION ALL SELECT slot, team_name, 3, 'avg_shots_on_target', avg_shots_on_target FROM chosen
UNION ALL SELECT slot, team_name, 4, 'avg_corners', avg_corners FROM chosen
UNION ALL SELECT slot, team_name, 5, 'avg_pass_accuracy', avg_pass_accuracy FROM chosen
