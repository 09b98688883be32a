-- Stored matches with the derived flag: any statistics row for the match.
SELECT m.*, EXISTS (SELECT 1 FROM match_stats s WHERE s.match_id = m.match_id) AS has_stats
FROM matches m
