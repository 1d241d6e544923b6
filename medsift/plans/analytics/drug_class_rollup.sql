-- Risk per drug, per class and overall.
SELECT CASE grouping(drug_class, drug_name) WHEN 0 THEN 'drug' WHEN 1 THEN 'class' ELSE 'total' END
           AS level,
       drug_class, drug_name, count(report_id) AS num_reports,
       count(report_id) FILTER (severity = 'Severe') AS num_severe_reports,
       avg(seriousness_score) AS mean_severity,
       0.4::DOUBLE * num_reports + 0.6::DOUBLE * mean_severity AS risk_score
FROM (${derived_history})
GROUP BY ROLLUP (drug_class, drug_name)
HAVING count(*) > 0
