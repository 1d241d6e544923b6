-- Pair scores from a fresh run over the history and the feed.
SELECT drug_name, adverse_event, count(report_id) AS num_reports,
       count(report_id) FILTER (arrival_id IS NOT NULL) AS added_reports,
       avg(seriousness_score) AS mean_severity,
       0.3::DOUBLE * num_reports + 0.7::DOUBLE * mean_severity AS signal_score
FROM ((${derived_history}) UNION ALL BY NAME (${derived_feed}))
GROUP BY drug_name, adverse_event
