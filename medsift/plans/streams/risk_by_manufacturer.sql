-- The risk score of each manufacturer over delivered reports.
SELECT manufacturer, count(report_id) AS num_reports, avg(seriousness_score) AS mean_severity,
       0.4::DOUBLE * num_reports + 0.6::DOUBLE * mean_severity AS risk_score
FROM (${derived_feed})
GROUP BY manufacturer
