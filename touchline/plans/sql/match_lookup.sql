-- The detail row of the newest detailed match.
SELECT * FROM match_details
WHERE match_id = (SELECT match_id FROM match_details ORDER BY match_date DESC NULLS FIRST, match_id LIMIT 1)
