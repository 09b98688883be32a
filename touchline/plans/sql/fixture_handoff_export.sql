-- Hand-off records: the listings with the raw date text.
SELECT call_id, position, fixture_id, date, status, round, season, home_team, home_team_id,
       away_team, away_team_id, home_goals, away_goals
FROM fixture_feed
