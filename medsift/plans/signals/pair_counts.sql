-- The number of reports of each drug and event pair.
SELECT drug_name, adverse_event, count(*) AS a
FROM (${derived_history})
WHERE report_id IS NOT NULL AND drug_name IS NOT NULL AND adverse_event IS NOT NULL
GROUP BY drug_name, adverse_event
