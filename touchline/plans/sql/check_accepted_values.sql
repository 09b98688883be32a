-- Match statuses other than FT, with row counts.
SELECT status AS value, CAST(count(*) AS BIGINT) AS row_count
FROM matches WHERE status IS NOT NULL AND status NOT IN ('FT') GROUP BY status
