-- The newest detailed match.
SELECT match_id, match_date,
       coalesce(home_team, '?') || ' ' || coalesce(CAST(home_goals AS VARCHAR), '?') || '-' ||
       coalesce(CAST(away_goals AS VARCHAR), '?') || ' ' || coalesce(away_team, '?') || ' (' ||
       coalesce(strftime(match_date, '%Y-%m-%d'), '?') || ')' AS label
FROM match_details
ORDER BY match_date DESC NULLS FIRST, match_id
LIMIT 1
