-- Typed statistics rows of ok calls.
SELECT * FROM stats_feed
