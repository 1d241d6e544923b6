-- Severe reports per drug.
SELECT drug_name, count(report_id) AS num_severe_reports
FROM (${derived_history})
WHERE severity = 'Severe'
GROUP BY drug_name
