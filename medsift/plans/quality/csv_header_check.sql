-- The first position at which each file's header departs from the report columns.
WITH headers AS (
    SELECT file_name, count(*) OVER (PARTITION BY file_name) - 1 AS num_records,
           if(well_quoted, fields, [text]) AS found,
           (SELECT list(column_name ORDER BY position) FROM (${report_columns})) AS expected
    FROM (${export_fields})
    QUALIFY is_header
), compared AS (
    SELECT *, [
        position FOR position IN range(1, greatest(len(found), len(expected)) + 1)
        IF translate(found[position], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           IS DISTINCT FROM expected[position]
    ][1]::INT AS first_mismatch
    FROM headers
)
SELECT file_name, num_records, len(found)::INT AS num_columns, first_mismatch IS NULL AS conforms,
       first_mismatch, expected[first_mismatch] AS expected_name,
       found[first_mismatch] AS found_name
FROM compared
