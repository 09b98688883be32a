-- Total statistics rows behind the team ranking.
SELECT CAST(coalesce(sum(matches_with_stats), 0) AS BIGINT) AS total_rows FROM team_stats
