-- One row per listed fixture of every ok fixtures call (copies removed), with the raw date text.
WITH ok_calls AS (
  SELECT DISTINCT call_id, league_id AS request_league, season AS request_season, round AS request_round, requested_at, body
  FROM fixture_calls
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
listed AS (
  SELECT call_id, request_league, request_season, request_round, requested_at,
         unnest(els) AS e, unnest(range(len(els))) AS pos
  FROM (SELECT *, CASE WHEN json_type(body, '$.response') = 'ARRAY'
                       THEN json_extract(body, '$.response[*]') END AS els FROM ok_calls)),
typed AS (
  SELECT call_id, CAST(pos AS INTEGER) AS position, request_league, request_season, request_round, requested_at,
         CASE WHEN json_type(e, '$.fixture.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.fixture.id') AS BIGINT) END AS fixture_id,
         json_extract_string(e, '$.fixture.date') AS date,
         json_extract_string(e, '$.fixture.status.short') AS status,
         json_extract_string(e, '$.league.round') AS round,
         CASE WHEN json_type(e, '$.league.season') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.league.season') AS INTEGER) END AS season,
         CASE WHEN json_type(e, '$.teams.home.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.teams.home.id') AS BIGINT) END AS home_team_id,
         json_extract_string(e, '$.teams.home.name') AS home_team,
         CASE WHEN json_type(e, '$.teams.away.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.teams.away.id') AS BIGINT) END AS away_team_id,
         json_extract_string(e, '$.teams.away.name') AS away_team,
         CASE WHEN json_type(e, '$.goals.home') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.goals.home') AS INTEGER) END AS home_goals,
         CASE WHEN json_type(e, '$.goals.away') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.goals.away') AS INTEGER) END AS away_goals
  FROM listed)
SELECT *, TRY_CAST(regexp_replace(date, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') AS TIMESTAMP) AS kickoff FROM typed
