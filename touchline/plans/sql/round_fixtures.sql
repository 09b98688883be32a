-- Listings of ok calls requested for league 900, season 2024, any round.
SELECT call_id, position, fixture_id, kickoff, status, round, season, home_team_id, home_team,
       away_team_id, away_team, home_goals, away_goals
FROM fixture_feed WHERE request_league = 900 AND request_season = 2024
