-- First statistics row per (match, team), NULL-safely, whose key is not stored.
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, team_id ORDER BY call_id, position) AS rn FROM stats_feed)
SELECT match_id, team_id, possession, shots_total, shots_on_target, shots_off_target, shots_blocked, corners, fouls,
       yellow_cards, red_cards, passes_total, passes_accurate, pass_accuracy
FROM firsts f
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM match_stats s WHERE s.match_id IS NOT DISTINCT FROM f.match_id AND s.team_id IS NOT DISTINCT FROM f.team_id)
