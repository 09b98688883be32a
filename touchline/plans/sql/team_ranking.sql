-- Teams ascending by mean possession, NULLs last, ties by name.
SELECT CAST(row_number() OVER (ORDER BY avg_possession ASC NULLS LAST, team_name) AS INTEGER) AS position,
       team_name, avg_possession AS value
FROM team_stats
