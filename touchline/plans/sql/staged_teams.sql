-- Staged teams: every stored team, unchanged.
SELECT team_id, team_name FROM teams
