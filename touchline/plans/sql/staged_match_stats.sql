-- Staged statistics: every stored row, keys and the twelve metrics.
SELECT match_id, team_id, possession, shots_total, shots_on_target, shots_off_target, shots_blocked,
       corners, fouls, yellow_cards, red_cards, passes_total, passes_accurate, pass_accuracy
FROM match_stats
