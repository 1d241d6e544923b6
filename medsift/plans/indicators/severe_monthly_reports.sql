-- Severe reports per month.
SELECT left(report_date, 7) AS report_month, count(report_id) AS num_severe_reports
FROM (${derived_history})
WHERE severity = 'Severe'
GROUP BY report_month
ORDER BY report_month NULLS FIRST
