-- Stored matches with at least one statistics row.
SELECT m.match_id FROM matches m
WHERE EXISTS (SELECT 1 FROM match_stats s WHERE s.match_id = m.match_id)
