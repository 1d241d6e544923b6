-- Delivered pairs that no history row has.
SELECT drug_name, adverse_event, min(arrival_id) AS first_arrival_id,
       first(report_id ORDER BY arrival_id) AS first_report_id,
       count(report_id) AS num_reports,
       count(report_id) FILTER (severity = 'Severe') AS num_severe_reports
FROM (${derived_feed})
ANTI JOIN (${derived_history}) USING (drug_name, adverse_event)
WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL
GROUP BY drug_name, adverse_event
