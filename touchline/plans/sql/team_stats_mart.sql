-- Per team name: rows, six means rounded half away from zero to one place (exact integer
-- arithmetic on sums times 100), and two card totals.
WITH s AS (SELECT t.team_name, m.* FROM match_stats m JOIN teams t ON m.team_id = t.team_id),
agg AS (
  SELECT team_name, count(*) AS n,
    CAST(sum(possession) * 100 AS HUGEINT) AS s1, count(possession) AS n1,
    CAST(sum(shots_total) * 100 AS HUGEINT) AS s2, count(shots_total) AS n2,
    CAST(sum(shots_on_target) * 100 AS HUGEINT) AS s3, count(shots_on_target) AS n3,
    CAST(sum(corners) * 100 AS HUGEINT) AS s4, count(corners) AS n4,
    CAST(sum(passes_accurate) * 100 AS HUGEINT) AS s5, count(passes_accurate) AS n5,
    CAST(sum(pass_accuracy) * 100 AS HUGEINT) AS s6, count(pass_accuracy) AS n6,
    sum(yellow_cards) AS y, sum(red_cards) AS r
  FROM s GROUP BY team_name)
SELECT team_name, CAST(n AS BIGINT) AS matches_with_stats,
  CAST(sign(s1) * ((abs(s1) + 5 * n1) // (10 * nullif(n1, 0))) AS DOUBLE) / 10 AS avg_possession,
  CAST(sign(s2) * ((abs(s2) + 5 * n2) // (10 * nullif(n2, 0))) AS DOUBLE) / 10 AS avg_shots,
  CAST(sign(s3) * ((abs(s3) + 5 * n3) // (10 * nullif(n3, 0))) AS DOUBLE) / 10 AS avg_shots_on_target,
  CAST(sign(s4) * ((abs(s4) + 5 * n4) // (10 * nullif(n4, 0))) AS DOUBLE) / 10 AS avg_corners,
  CAST(sign(s5) * ((abs(s5) + 5 * n5) // (10 * nullif(n5, 0))) AS DOUBLE) / 10 AS avg_passes_accurate,
  CAST(sign(s6) * ((abs(s6) + 5 * n6) // (10 * nullif(n6, 0))) AS DOUBLE) / 10 AS avg_pass_accuracy,
  CAST(y AS BIGINT) AS total_yellow_cards, CAST(r AS BIGINT) AS total_red_cards
FROM agg
