-- The four running indicators over the feed as CSV keeps it: empty text becomes null.
WITH delivered AS (
    SELECT * REPLACE (
        nullif(report_id, '') AS report_id,
        nullif(age_group, '') AS age_group,
        nullif(manufacturer, '') AS manufacturer
    )
    FROM report_feed
)
FROM (WITH report_feed AS (FROM delivered) FROM (${stacked_running_indicators}))
