-- Standings per requested league and season; each fixture counts by its newest listing.
WITH newest AS (
  SELECT * FROM fixture_feed WHERE fixture_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY requested_at DESC, call_id DESC, position DESC) = 1),
games AS (
  SELECT * FROM newest WHERE status = 'FT' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
    AND home_team_id IS DISTINCT FROM away_team_id),
sides AS (
  SELECT request_league, request_season, home_team_id AS team_id, home_goals AS f, away_goals AS a FROM games
  UNION ALL
  SELECT request_league, request_season, away_team_id, away_goals, home_goals FROM games),
totals AS (
  SELECT request_league AS league_id, request_season AS season, team_id, count(*) AS played,
         count(*) FILTER (f > a) AS won, count(*) FILTER (f = a) AS drawn, count(*) FILTER (f < a) AS lost,
         CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(a) AS BIGINT) AS goals_against
  FROM sides WHERE team_id IS NOT NULL GROUP BY ALL),
scored AS (SELECT *, goals_for - goals_against AS goal_difference, 3 * won + drawn AS points FROM totals),
pairs AS (
  SELECT home_team_id AS team_id, home_team AS team_name, call_id, position, 0 AS side FROM fixture_feed
  UNION ALL
  SELECT away_team_id, away_team, call_id, position, 1 FROM fixture_feed),
first_names AS (
  SELECT team_id, team_name FROM pairs WHERE team_id IS NOT NULL AND team_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY call_id, position, side) = 1)
SELECT s.league_id, s.season,
       (SELECT count(*) + 1 FROM scored b WHERE b.league_id = s.league_id AND b.season = s.season
         AND (b.points, b.goal_difference, b.goals_for) > (s.points, s.goal_difference, s.goals_for)) AS rank,
       s.team_id, coalesce(t.team_name, n.team_name) AS team_name,
       played, won, drawn, lost, goals_for, goals_against, goal_difference, points
FROM scored s LEFT JOIN teams t USING (team_id) LEFT JOIN first_names n USING (team_id)
