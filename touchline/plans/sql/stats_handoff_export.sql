-- The statistics hand-off read back: latest ok, non-empty call per match, with the call id.
WITH latest AS (
  SELECT *, max(call_id) OVER (PARTITION BY match_id) AS latest_call FROM stats_feed)
SELECT match_id, position, team_id, team_name, call_id, possession, shots_total, shots_on_target, shots_off_target,
       shots_blocked, corners, fouls, yellow_cards, red_cards, passes_total, passes_accurate, pass_accuracy
FROM latest WHERE call_id = latest_call
