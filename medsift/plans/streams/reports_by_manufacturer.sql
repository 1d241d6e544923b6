-- Delivered reports per manufacturer.
SELECT manufacturer, count(report_id) AS num_reports
FROM report_feed
GROUP BY manufacturer
