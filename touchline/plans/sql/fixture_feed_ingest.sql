-- Flat typed fixture listings of ok calls.
SELECT call_id, position, fixture_id, kickoff, status, round, season, home_team_id, home_team,
       away_team_id, away_team, home_goals, away_goals
FROM fixture_feed
