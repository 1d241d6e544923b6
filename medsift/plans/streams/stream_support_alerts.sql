-- Delivered reports that are their pair's eleventh, counting the history first.
WITH numbered AS (
    SELECT drug_name, adverse_event, arrival_id, report_id,
           count(*) OVER so_far AS position,
           count(*) FILTER (arrival_id IS NULL) OVER so_far AS history_reports,
           avg(seriousness_score) OVER so_far AS mean_severity
    FROM ((${derived_history}) UNION ALL BY NAME (${derived_feed}))
    WHERE report_id IS NOT NULL AND drug_name IS NOT NULL AND adverse_event IS NOT NULL
    WINDOW so_far AS (PARTITION BY drug_name, adverse_event ORDER BY arrival_id NULLS FIRST)
)
SELECT drug_name, adverse_event, history_reports, arrival_id, report_id, mean_severity,
       0.3::DOUBLE * 11 + 0.7::DOUBLE * mean_severity AS signal_score
FROM numbered
WHERE position = 11 AND arrival_id IS NOT NULL
