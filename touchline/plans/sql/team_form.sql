-- Every finished match of a team with its last five up to then, found by counting backwards.
WITH games AS (
  SELECT * FROM matches WHERE status = 'FT' AND kickoff IS NOT NULL AND home_goals IS NOT NULL
    AND away_goals IS NOT NULL AND home_team_id IS DISTINCT FROM away_team_id),
sides AS (
  SELECT match_id, kickoff, home_team_id AS team_id, home_goals AS f, away_goals AS a FROM games
  UNION ALL
  SELECT match_id, kickoff, away_team_id, away_goals, home_goals FROM games),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY kickoff, match_id) AS n FROM sides
  WHERE team_id IS NOT NULL),
recent AS (
  SELECT x.match_id, x.team_id, y.match_id AS other, y.f, y.a
  FROM numbered x JOIN numbered y ON x.team_id = y.team_id AND y.n BETWEEN x.n - 4 AND x.n),
goals AS (
  SELECT match_id, team_id, CAST(count(*) AS INTEGER) AS matches,
         CAST(sum(CASE WHEN f > a THEN 3 WHEN f = a THEN 1 ELSE 0 END) AS INTEGER) AS points,
         CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(a) AS BIGINT) AS goals_against
  FROM recent GROUP BY ALL),
means AS (
  SELECT r.match_id, r.team_id,
         (CAST(100 * sum(possession) AS BIGINT) + 5 * count(possession)) // (10 * count(possession)) / 10 AS p,
         (CAST(100 * sum(shots_total) AS BIGINT) + 5 * count(shots_total)) // (10 * count(shots_total)) / 10 AS s,
         (CAST(100 * sum(shots_on_target) AS BIGINT) + 5 * count(shots_on_target))
           // (10 * count(shots_on_target)) / 10 AS t
  FROM recent r JOIN match_stats m ON m.match_id = r.other AND m.team_id = r.team_id GROUP BY ALL)
SELECT x.match_id, x.team_id, x.kickoff, CASE WHEN x.f > x.a THEN 'W' WHEN x.f = x.a THEN 'D' ELSE 'L' END AS result,
       g.matches, g.points, g.goals_for, g.goals_against,
       m.p AS avg_possession, m.s AS avg_shots, m.t AS avg_shots_on_target
FROM numbered x JOIN goals g USING (match_id, team_id) LEFT JOIN means m USING (match_id, team_id)
