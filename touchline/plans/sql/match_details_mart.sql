-- Flagged finished matches with the home and away statistics rows side by side.
WITH staged AS (
  SELECT m.match_id, CAST(m.kickoff AS DATE) AS match_date, m.round,
         m.home_team_id, m.away_team_id, m.home_goals, m.away_goals
  FROM matches m WHERE m.status = 'FT'
    AND EXISTS (SELECT 1 FROM match_stats s WHERE s.match_id = m.match_id)),
one_row AS (
  SELECT * FROM match_stats
  QUALIFY row_number() OVER (
    PARTITION BY match_id, team_id
    ORDER BY possession DESC NULLS LAST, shots_total DESC NULLS LAST, shots_on_target DESC NULLS LAST,
             corners DESC NULLS LAST, fouls DESC NULLS LAST, yellow_cards DESC NULLS LAST,
             red_cards DESC NULLS LAST, passes_accurate DESC NULLS LAST, pass_accuracy DESC NULLS LAST) = 1)
SELECT m.match_id, m.match_date, m.round, h.team_name AS home_team, a.team_name AS away_team,
       m.home_goals, m.away_goals,
       CASE WHEN m.home_goals > m.away_goals THEN h.team_name
            WHEN m.away_goals > m.home_goals THEN a.team_name
            ELSE 'Match nul' END AS winner,
       sh.possession AS home_possession, sh.shots_total AS home_shots_total,
       sh.shots_on_target AS home_shots_on_target, sh.corners AS home_corners, sh.fouls AS home_fouls,
       sh.yellow_cards AS home_yellow_cards, sh.red_cards AS home_red_cards,
       sh.passes_accurate AS home_passes_accurate, sh.pass_accuracy AS home_pass_accuracy,
       sa.possession AS away_possession, sa.shots_total AS away_shots_total,
       sa.shots_on_target AS away_shots_on_target, sa.corners AS away_corners, sa.fouls AS away_fouls,
       sa.yellow_cards AS away_yellow_cards, sa.red_cards AS away_red_cards,
       sa.passes_accurate AS away_passes_accurate, sa.pass_accuracy AS away_pass_accuracy
FROM staged m
LEFT JOIN teams h ON m.home_team_id = h.team_id
LEFT JOIN teams a ON m.away_team_id = a.team_id
JOIN one_row sh ON sh.match_id = m.match_id AND sh.team_id = m.home_team_id
JOIN one_row sa ON sa.match_id = m.match_id AND sa.team_id = m.away_team_id
