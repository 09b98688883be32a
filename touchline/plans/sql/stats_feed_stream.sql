-- The streamed parse ends with exactly the batch parse of all statistics rows.
SELECT * FROM stats_feed
