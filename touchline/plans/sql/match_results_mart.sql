-- One row per finished match with team names and the winner ('Match nul' on a draw or missing score).
WITH staged AS (
  SELECT m.match_id, CAST(m.kickoff AS DATE) AS match_date, m.round, m.season,
         m.home_team_id, m.away_team_id, m.home_goals, m.away_goals,
         EXISTS (SELECT 1 FROM match_stats s WHERE s.match_id = m.match_id) AS has_stats
  FROM matches m WHERE m.status = 'FT')
SELECT m.match_id, m.match_date, m.round, m.season, h.team_name AS home_team, a.team_name AS away_team,
       m.home_goals, m.away_goals,
       CASE WHEN m.home_goals > m.away_goals THEN h.team_name
            WHEN m.away_goals > m.home_goals THEN a.team_name
            ELSE 'Match nul' END AS winner,
       m.has_stats
FROM staged m
LEFT JOIN teams h ON m.home_team_id = h.team_id
LEFT JOIN teams a ON m.away_team_id = a.team_id
