-- Severe reports per primary reaction, most first.
SELECT adverse_event, count(report_id) AS num_severe_events
FROM (${derived_history})
WHERE severity = 'Severe'
GROUP BY adverse_event
ORDER BY num_severe_events DESC
