-- On-time and late reports per week of receipt and drug.
SELECT date_trunc('week', received_on)::DATE AS week_start, drug_name,
       count(*) FILTER (delay <= 30) AS num_reports,
       count(*) FILTER (delay <= 30 AND severity = 'Severe') AS num_severe_reports,
       count(*) FILTER (delay > 30) AS num_late
FROM (SELECT *, arrived_at::DATE - received_on AS delay FROM (${derived_feed}))
WHERE report_id IS NOT NULL AND delay >= 0
GROUP BY week_start, drug_name
