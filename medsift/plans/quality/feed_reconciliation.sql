-- Each delivered report against the history rows of its id.
WITH delivered AS (
    SELECT arrival_id, report_id,
           struct_pack(*COLUMNS(* EXCLUDE (arrival_id, chunk_id, arrived_at))) AS content
    FROM report_feed
), known AS (
    SELECT report_id, struct_pack(*COLUMNS(*)) AS content FROM adverse_reports
)
SELECT arrival_id, delivered.report_id,
       CASE WHEN delivered.report_id IS NULL THEN 'no_id'
            WHEN count(known.report_id) = 0 THEN 'new'
            WHEN bool_or(known.content IS NOT DISTINCT FROM delivered.content) THEN 'unchanged'
            ELSE 'changed' END AS status,
       count(known.report_id) AS history_rows
FROM delivered LEFT JOIN known ON known.report_id = delivered.report_id
GROUP BY arrival_id, delivered.report_id
