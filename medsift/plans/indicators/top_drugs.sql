-- Reports per drug, most first.
SELECT drug_name, count(report_id) AS report_count
FROM (${derived_history})
GROUP BY drug_name
ORDER BY report_count DESC
