-- The eleven batch indicators over the feed.
WITH adverse_reports AS (FROM report_feed)
FROM (${stacked_batch_indicators})
