-- Use of a quota of 100 requests a day; a call may count in several columns.
WITH outcomes AS (
  SELECT DISTINCT call_id, requested_at, NULL AS match_id, false AS is_stats, http_status, body FROM fixture_calls
  UNION ALL
  SELECT DISTINCT call_id, requested_at, match_id, true, http_status, body FROM stat_calls),
calls AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
                     false) AS ok
  FROM outcomes),
judged AS (
  SELECT *, CAST(requested_at AS DATE) AS quota_date, coalesce(http_status = 429, false) AS refused,
         is_stats AND CASE WHEN ok THEN coalesce(json_array_length(body, '$.response'), 0) > 0 ELSE false END AS answered
  FROM calls)
SELECT quota_date, count(*) AS requests, greatest(count(*) - 100, 0) AS over_quota,
       count(*) FILTER (refused) AS refused,
       count(*) FILTER (EXISTS (SELECT 1 FROM judged r WHERE r.refused AND r.quota_date = c.quota_date
                                AND r.requested_at < c.requested_at)) AS after_refusal,
       count(*) FILTER (NOT ok AND NOT refused) AS failed,
       count(*) FILTER (is_stats AND ok AND NOT answered) AS empty_answers,
       count(*) FILTER (EXISTS (SELECT 1 FROM judged a WHERE a.answered AND a.match_id = c.match_id
                                AND (a.requested_at, a.call_id) < (c.requested_at, c.call_id))) AS repeat_requests
FROM judged c GROUP BY quota_date
