-- Stored matches with the values of their newest listing, if requested after the row was loaded.
WITH newest AS (
  SELECT * FROM fixture_feed WHERE fixture_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY requested_at DESC, call_id DESC, position DESC) = 1),
merged AS (
  SELECT m.match_id, m.loaded_at,
         m.kickoff AS old_kickoff, coalesce(n.kickoff, m.kickoff) AS kickoff,
         m.status AS old_status, coalesce(n.status, m.status) AS status,
         m.round AS old_round, coalesce(n.round, m.round) AS round,
         m.season AS old_season, coalesce(n.season, m.season) AS season,
         m.home_team_id AS old_home_team_id, coalesce(n.home_team_id, m.home_team_id) AS home_team_id,
         m.away_team_id AS old_away_team_id, coalesce(n.away_team_id, m.away_team_id) AS away_team_id,
         m.home_goals AS old_home_goals, coalesce(n.home_goals, m.home_goals) AS home_goals,
         m.away_goals AS old_away_goals, coalesce(n.away_goals, m.away_goals) AS away_goals
  FROM matches m LEFT JOIN newest n ON n.fixture_id = m.match_id AND n.requested_at > m.loaded_at)
SELECT match_id, kickoff, status, round, season, home_team_id, away_team_id, home_goals, away_goals, loaded_at,
       (kickoff, status, round, season, home_team_id, away_team_id, home_goals, away_goals)
         IS DISTINCT FROM
       (old_kickoff, old_status, old_round, old_season, old_home_team_id, old_away_team_id, old_home_goals, old_away_goals) AS updated
FROM merged
