-- Statistics call ids held by more than one landed row.
SELECT CAST(call_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM stat_calls WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1
