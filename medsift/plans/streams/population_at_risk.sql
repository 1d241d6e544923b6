-- Delivered reports per age group.
SELECT age_group, count(report_id) AS num_reports
FROM report_feed
GROUP BY age_group
