-- The fatality rate of each drug with more than ten reports, highest first.
SELECT drug_name, count(report_id) AS num_reports, avg(is_fatal::INT) AS fatality_rate
FROM (${derived_history})
GROUP BY drug_name
HAVING num_reports > 10
ORDER BY fatality_rate DESC NULLS LAST
