-- Nulls, distinct values, top frequency and longest text of each report column.
WITH both_tables AS (
    SELECT 'adverse_reports' AS table_name, * FROM adverse_reports
    UNION ALL
    SELECT 'report_feed', * EXCLUDE (arrival_id, chunk_id, arrived_at) FROM report_feed
), as_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (
            if(patient_age_years = 0, 0, patient_age_years) AS patient_age_years,
            if(patient_weight_kg = 0, 0, patient_weight_kg) AS patient_weight_kg
        )
        FROM both_tables
    )
), frequencies AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    GROUP BY ALL
), wanted AS (
    SELECT unnest(['adverse_reports', 'report_feed']) AS table_name, column_name, column_type
    FROM (${report_columns})
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS num_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS num_null,
       count(value) AS num_distinct,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       (max(length(value)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM wanted LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name
