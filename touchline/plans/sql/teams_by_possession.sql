-- The team statistics mart by mean possession, highest first, NULLs first, ties by name.
SELECT CAST(row_number() OVER (ORDER BY avg_possession DESC NULLS FIRST, team_name) AS INTEGER) AS position, *
FROM team_stats
