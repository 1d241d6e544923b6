-- All fifteen indicators over the exports.
WITH adverse_reports AS MATERIALIZED (${csv_ingest}),
report_feed AS (FROM adverse_reports)
FROM (${stacked_batch_indicators})
UNION ALL
SELECT collection, group_key, NULL, num_reports, mean_severity, risk_score
FROM (${stacked_running_indicators})
