-- Team names in binary order; the first and last are the default pair.
SELECT CAST(row_number() OVER (ORDER BY team_name) AS INTEGER) AS position, team_name,
       row_number() OVER (ORDER BY team_name) = 1 OR row_number() OVER (ORDER BY team_name) = count(*) OVER () AS is_default
FROM team_stats
