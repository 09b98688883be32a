-- Statistics rows joined to their team's name.
SELECT s.*, t.team_name FROM match_stats s JOIN teams t ON s.team_id = t.team_id
