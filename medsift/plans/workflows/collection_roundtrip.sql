-- The pair scores of the feed alone.
WITH adverse_reports AS (FROM report_feed)
FROM (${signal_detection})
