-- Detailed matches newest first (NULL dates first) with their display label.
SELECT CAST(row_number() OVER (ORDER BY match_date DESC NULLS FIRST, match_id) AS INTEGER) AS position,
       match_id, match_date,
       coalesce(home_team, '?') || ' ' || coalesce(CAST(home_goals AS VARCHAR), '?') || '-' ||
       coalesce(CAST(away_goals AS VARCHAR), '?') || ' ' || coalesce(away_team, '?') || ' (' ||
       coalesce(strftime(match_date, '%Y-%m-%d'), '?') || ')' AS label
FROM match_details
