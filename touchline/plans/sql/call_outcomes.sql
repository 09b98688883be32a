-- Every distinct landed call: ok when status 200 and the body is a JSON object.
WITH calls AS (
  SELECT DISTINCT call_id, 'fixtures' AS endpoint, http_status, body FROM fixture_calls
  UNION ALL
  SELECT DISTINCT call_id, 'fixtures/statistics', http_status, body FROM stat_calls),
classified AS (
  SELECT call_id, endpoint, http_status,
         coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
                  false) AS ok
  FROM calls)
SELECT call_id, endpoint, http_status, ok,
       CASE WHEN ok THEN NULL
            WHEN http_status = 429 THEN 'quota_depasse'
            WHEN http_status IS NULL OR http_status = 200 THEN 'max_tentatives_atteint'
            ELSE CAST(http_status AS VARCHAR) END AS error_code
FROM classified
