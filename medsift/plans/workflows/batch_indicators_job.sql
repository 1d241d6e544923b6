-- The eleven batch indicators over the exports.
WITH adverse_reports AS MATERIALIZED (${csv_ingest})
FROM (${stacked_batch_indicators})
