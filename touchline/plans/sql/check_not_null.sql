-- NULL counts of three match columns.
SELECT 'kickoff' AS column_name, CAST(count(*) FILTER (WHERE kickoff IS NULL) AS BIGINT) AS null_rows FROM matches
UNION ALL SELECT 'home_team_id', CAST(count(*) FILTER (WHERE home_team_id IS NULL) AS BIGINT) FROM matches
UNION ALL SELECT 'away_team_id', CAST(count(*) FILTER (WHERE away_team_id IS NULL) AS BIGINT) FROM matches
