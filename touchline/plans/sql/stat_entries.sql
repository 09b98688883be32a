-- Every kept statistics entry of ok calls: raw text, cleaned text, and whether it is the one used.
WITH ok_calls AS (
  SELECT DISTINCT call_id, body FROM stat_calls
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
elements AS (
  SELECT call_id, unnest(els) AS e, unnest(range(len(els))) AS pos
  FROM (SELECT *, CASE WHEN json_type(body, '$.response') = 'ARRAY' THEN json_extract(body, '$.response[*]') END AS els
        FROM ok_calls)),
entries AS (
  SELECT call_id, CAST(pos AS INTEGER) AS position, unnest(st) AS s, unnest(range(len(st))) AS i
  FROM (SELECT *, CASE WHEN json_type(e, '$.statistics') = 'ARRAY' THEN json_extract(e, '$.statistics[*]') END AS st
        FROM elements)),
labelled AS (
  SELECT call_id, position, CAST(i AS INTEGER) AS entry, json_extract_string(s, '$.type') AS label,
         coalesce(json_type(s, '$.value'), 'NULL') AS vtype, json_extract_string(s, '$.value') AS raw
  FROM entries),
metrics AS (
  SELECT * FROM (VALUES ('Ball Possession', 'possession'), ('Total Shots', 'shots_total'),
    ('Shots on Goal', 'shots_on_target'), ('Shots off Goal', 'shots_off_target'), ('Blocked Shots', 'shots_blocked'),
    ('Corner Kicks', 'corners'), ('Fouls', 'fouls'), ('Yellow Cards', 'yellow_cards'), ('Red Cards', 'red_cards'),
    ('Total passes', 'passes_total'), ('Passes accurate', 'passes_accurate'), ('Passes %', 'pass_accuracy'))
    AS m(label, metric))
SELECT l.call_id, l.position, l.entry, l.label, m.metric, CASE WHEN l.vtype = 'NULL' THEN NULL ELSE l.raw END AS raw,
       CASE WHEN l.vtype = 'NULL' THEN NULL
            WHEN l.vtype = 'VARCHAR' AND suffix(l.raw, '%') THEN
              regexp_replace(regexp_replace(CAST(TRY_CAST(trim(replace(l.raw, '%', '')) AS DECIMAL(38,10)) AS VARCHAR),
                                            '(\.[0-9]*?)0+$', '\1'), '\.$', '')
            ELSE l.raw END AS cleaned,
       l.entry = max(l.entry) OVER (PARTITION BY l.call_id, l.position, l.label) AS wins
FROM labelled l JOIN metrics m ON l.label = m.label
