-- Finished matches (status exactly FT), kick-off as a date, with the statistics flag.
SELECT m.match_id, CAST(m.kickoff AS DATE) AS match_date, m.status, m.round, m.season,
       m.home_team_id, m.away_team_id, m.home_goals, m.away_goals,
       EXISTS (SELECT 1 FROM match_stats s WHERE s.match_id = m.match_id) AS has_stats
FROM matches m
WHERE m.status = 'FT'
