-- Score line and caption of each detailed match.
SELECT match_id,
       coalesce(home_team, '?') || ' ' || coalesce(CAST(home_goals AS VARCHAR), '?') || ' - ' ||
       coalesce(CAST(away_goals AS VARCHAR), '?') || ' ' || coalesce(away_team, '?') AS score_line,
       'Vainqueur : ' || coalesce(winner, '?') || ' · Journée ' || coalesce(round, '?') AS caption
FROM match_details
