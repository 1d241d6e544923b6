-- Reports per month.
SELECT left(report_date, 7) AS report_month, count(report_id) AS num_reports
FROM (${derived_history})
GROUP BY report_month
ORDER BY report_month NULLS FIRST
