-- The hospitalization rate of each drug with more than ten reports, highest first.
SELECT drug_name, count(report_id) AS num_reports, avg(is_hospitalized::INT) AS hospitalization_rate
FROM (${derived_history})
GROUP BY drug_name
HAVING num_reports > 10
ORDER BY hospitalization_rate DESC NULLS LAST
