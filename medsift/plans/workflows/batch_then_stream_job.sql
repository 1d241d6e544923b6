-- The size of all fifteen indicators over the exports.
WITH adverse_reports AS MATERIALIZED (${csv_ingest}),
report_feed AS (FROM adverse_reports),
batch_collections AS (
    SELECT unnest([
        'top_drugs', 'number_of_reports', 'severe_reports', 'adverse_events',
        'severe_adverse_events', 'monthly_reports', 'severe_monthly_reports', 'risk_score',
        'signal_detection', 'hospitalization_by_drug', 'fatality_by_drug'
    ]) AS collection
    WHERE EXISTS (FROM adverse_reports)
)
SELECT collection, 'batch' AS written_by, count(count_value) AS num_rows,
       coalesce(sum(count_value), 0)::BIGINT AS total_count
FROM batch_collections
LEFT JOIN (${stacked_batch_indicators}) USING (collection)
GROUP BY collection
UNION ALL
SELECT collection, 'stream', count(*), sum(num_reports)::BIGINT
FROM (${stacked_running_indicators})
GROUP BY collection
