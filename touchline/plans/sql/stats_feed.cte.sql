-- One typed row per team element of every ok statistics call (copies removed), with the
-- twelve kept metrics cleaned and converted, and the metrics that would not convert.
WITH ok_calls AS (
  SELECT DISTINCT call_id, match_id, body FROM stat_calls
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
elements AS (
  SELECT call_id, match_id, unnest(els) AS e, unnest(range(len(els))) AS pos
  FROM (SELECT *, CASE WHEN json_type(body, '$.response') = 'ARRAY' THEN json_extract(body, '$.response[*]') END AS els
        FROM ok_calls)),
heads AS (
  SELECT call_id, CAST(pos AS INTEGER) AS position, match_id,
         CASE WHEN json_type(e, '$.team.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.team.id') AS BIGINT) END AS team_id,
         json_extract_string(e, '$.team.name') AS team_name,
         CASE WHEN json_type(e, '$.statistics') = 'ARRAY' THEN json_extract(e, '$.statistics[*]') END AS st
  FROM elements),
entries AS (
  SELECT call_id, position, unnest(st) AS s, unnest(range(len(st))) AS i FROM heads),
labelled AS (
  SELECT call_id, position, i, json_extract_string(s, '$.type') AS label,
         coalesce(json_type(s, '$.value'), 'NULL') AS vtype, json_extract_string(s, '$.value') AS vtext
  FROM entries),
last_entries AS (
  SELECT call_id, position, label, arg_max(vtype, i) AS vtype, arg_max(vtext, i) AS vtext
  FROM labelled
  WHERE label IN ('Ball Possession', 'Total Shots', 'Shots on Goal', 'Shots off Goal', 'Blocked Shots', 'Corner Kicks',
                  'Fouls', 'Yellow Cards', 'Red Cards', 'Total passes', 'Passes accurate', 'Passes %')
  GROUP BY call_id, position, label),
cleaned AS (
  SELECT *,
         CASE WHEN is_percent THEN (CASE WHEN percent_number IS NOT NULL THEN 'number' ELSE 'null' END)
              WHEN vtype = 'NULL' THEN 'null' WHEN vtype = 'VARCHAR' THEN 'text'
              WHEN vtype IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS kind,
         CASE WHEN is_percent THEN percent_number
              WHEN vtype IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(vtext AS DECIMAL(38,10)) END AS number
  FROM (SELECT *, vtype = 'VARCHAR' AND suffix(vtext, '%') AS is_percent,
               TRY_CAST(trim(replace(vtext, '%', '')) AS DECIMAL(38,10)) AS percent_number
        FROM last_entries)),
converted AS (
  SELECT call_id, position, label, kind,
         CASE WHEN kind = 'number' THEN TRY_CAST(round_even(number, 0) AS INTEGER)
              WHEN kind = 'text' AND regexp_full_match(vtext, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(vtext) AS INTEGER)
         END AS int_value,
         CASE WHEN kind = 'number' THEN TRY_CAST(number AS DECIMAL(5,2))
              WHEN kind = 'text' AND regexp_full_match(vtext, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
              THEN TRY_CAST(TRY_CAST(trim(vtext) AS DECIMAL(38,10)) AS DECIMAL(5,2))
         END AS dec_value
  FROM cleaned),
pivoted AS (
  SELECT call_id, position,
    max(dec_value) FILTER (WHERE label = 'Ball Possession') AS possession,
    max(int_value) FILTER (WHERE label = 'Total Shots') AS shots_total,
    max(int_value) FILTER (WHERE label = 'Shots on Goal') AS shots_on_target,
    max(int_value) FILTER (WHERE label = 'Shots off Goal') AS shots_off_target,
    max(int_value) FILTER (WHERE label = 'Blocked Shots') AS shots_blocked,
    max(int_value) FILTER (WHERE label = 'Corner Kicks') AS corners,
    max(int_value) FILTER (WHERE label = 'Fouls') AS fouls,
    max(int_value) FILTER (WHERE label = 'Yellow Cards') AS yellow_cards,
    max(int_value) FILTER (WHERE label = 'Red Cards') AS red_cards,
    max(int_value) FILTER (WHERE label = 'Total passes') AS passes_total,
    max(int_value) FILTER (WHERE label = 'Passes accurate') AS passes_accurate,
    max(dec_value) FILTER (WHERE label = 'Passes %') AS pass_accuracy,
    bool_or(kind <> 'null' AND dec_value IS NULL) FILTER (WHERE label = 'Ball Possession') AS f1,
    bool_or(kind <> 'null' AND int_value IS NULL) FILTER (WHERE label = 'Total Shots') AS f2,
    bool_or(kind <> 'null' AND int_value IS NULL) FILTER (WHERE label = 'Shots on Goal') AS f3,
    bool_or(kind <> 'null' AND int_value IS NULL) FILTER (WHERE label = 'Shots off Goal') AS f4,
    bool_or(kind <> 'null' AND int_value IS NULL) FILTER (WHERE label = 'Blocked Shots') AS f5,
    bool_or(kind <> 'null' AND int_value IS NULL) FILTER (WHERE label = 'Corner Kicks') AS f6,
    bool_or(kind <> 'null' AND int_value IS NULL) FILTER (WHERE label = 'Fouls') AS f7,
    bool_or(kind <> 'null' AND int_value IS NULL) FILTER (WHERE label = 'Yellow Cards') AS f8,
    bool_or(kind <> 'null' AND int_value IS NULL) FILTER (WHERE label = 'Red Cards') AS f9,
    bool_or(kind <> 'null' AND int_value IS NULL) FILTER (WHERE label = 'Total passes') AS f10,
    bool_or(kind <> 'null' AND int_value IS NULL) FILTER (WHERE label = 'Passes accurate') AS f11,
    bool_or(kind <> 'null' AND dec_value IS NULL) FILTER (WHERE label = 'Passes %') AS f12
  FROM converted GROUP BY call_id, position)
SELECT h.call_id, h.position, h.match_id, h.team_id, h.team_name,
       p.possession, p.shots_total, p.shots_on_target, p.shots_off_target, p.shots_blocked, p.corners, p.fouls,
       p.yellow_cards, p.red_cards, p.passes_total, p.passes_accurate, p.pass_accuracy,
       list_filter([CASE WHEN p.f1 THEN 'possession' END, CASE WHEN p.f2 THEN 'shots_total' END,
                    CASE WHEN p.f3 THEN 'shots_on_target' END, CASE WHEN p.f4 THEN 'shots_off_target' END,
                    CASE WHEN p.f5 THEN 'shots_blocked' END, CASE WHEN p.f6 THEN 'corners' END,
                    CASE WHEN p.f7 THEN 'fouls' END, CASE WHEN p.f8 THEN 'yellow_cards' END,
                    CASE WHEN p.f9 THEN 'red_cards' END, CASE WHEN p.f10 THEN 'passes_total' END,
                    CASE WHEN p.f11 THEN 'passes_accurate' END, CASE WHEN p.f12 THEN 'pass_accuracy' END],
                   lambda x: x IS NOT NULL) AS unconvertible
FROM heads h LEFT JOIN pivoted p ON h.call_id = p.call_id AND h.position = p.position
