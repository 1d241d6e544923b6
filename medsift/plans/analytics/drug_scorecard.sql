-- All indicators of each drug with its most frequent event.
WITH frame AS (
    SELECT *, count(adverse_event) OVER (PARTITION BY drug_name, adverse_event) AS event_rows
    FROM (${derived_history})
)
SELECT drug_name, count(report_id) AS num_reports,
       count(report_id) FILTER (severity = 'Severe') AS num_severe_reports,
       avg(seriousness_score) AS mean_severity,
       0.4::DOUBLE * num_reports + 0.6::DOUBLE * mean_severity AS risk_score,
       if(num_reports > 10, avg(is_hospitalized::INT), NULL) AS hospitalization_rate,
       if(num_reports > 10, avg(is_fatal::INT), NULL) AS fatality_rate,
       avg((outcome = 'Recovered')::INT) AS recovery_rate,
       first(adverse_event ORDER BY event_rows DESC, adverse_event) AS top_event
FROM frame
GROUP BY drug_name
