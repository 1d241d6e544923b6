-- Manufacturer risk over the last-arrived version of each case.
WITH current_versions AS (
    FROM (${derived_feed})
    WHERE report_id IS NOT NULL
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY report_id)
)
SELECT manufacturer, count(report_id) AS num_reports, avg(seriousness_score) AS mean_severity,
       0.4::DOUBLE * num_reports + 0.6::DOUBLE * mean_severity AS risk_score
FROM current_versions
GROUP BY manufacturer
