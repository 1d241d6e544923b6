-- The signal score of each drug and event pair, highest first.
SELECT drug_name, adverse_event,
       count(report_id) AS num_reports, avg(seriousness_score) AS mean_severity,
       0.3::DOUBLE * num_reports + 0.7::DOUBLE * mean_severity AS signal_score
FROM (${derived_history})
GROUP BY drug_name, adverse_event
ORDER BY signal_score DESC
