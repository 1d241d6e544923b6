-- Reports per drug.
SELECT drug_name, count(report_id) AS num_reports
FROM (${derived_history})
GROUP BY drug_name
