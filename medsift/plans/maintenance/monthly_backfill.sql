-- Per month: the history rows and the distinct feed rows that the history lacks.
WITH source AS (
    SELECT *, false AS is_added FROM adverse_reports
    UNION ALL
    SELECT *, true
    FROM (
        SELECT * EXCLUDE (arrival_id, chunk_id, arrived_at) FROM report_feed
        EXCEPT
        FROM adverse_reports
    )
)
SELECT if(received_on IS NULL, 'unknown', left(receive_date, 7)) AS archive_month,
       count(*) FILTER (NOT is_added) AS rows_before,
       count(*) FILTER (is_added) AS rows_added,
       count(report_id) AS num_reports,
       count(report_id) FILTER (severity = 'Severe') AS num_severe_reports
FROM (${derived_columns})
GROUP BY archive_month
