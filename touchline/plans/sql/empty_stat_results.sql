-- Matches whose ok statistics calls all came back with no team elements.
WITH ok AS (
  SELECT DISTINCT call_id, match_id, requested_at,
         coalesce(CASE WHEN json_type(body, '$.response') = 'ARRAY' THEN json_array_length(body, '$.response') END, 0) > 0 AS has_rows
  FROM stat_calls
  WHERE match_id IS NOT NULL AND http_status = 200
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
SELECT match_id, CAST(count(DISTINCT call_id) FILTER (WHERE NOT has_rows) AS BIGINT) AS empty_calls,
       max(requested_at) FILTER (WHERE NOT has_rows) AS last_requested_at
FROM ok GROUP BY match_id
HAVING count(*) FILTER (WHERE has_rows) = 0
