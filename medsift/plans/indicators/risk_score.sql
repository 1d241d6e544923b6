-- The risk score of each drug, highest first.
SELECT drug_name, count(report_id) AS num_reports, avg(seriousness_score) AS mean_severity,
       0.4::DOUBLE * num_reports + 0.6::DOUBLE * mean_severity AS risk_score
FROM (${derived_history})
GROUP BY drug_name
ORDER BY risk_score DESC
