-- Each file's data records in runs of 5,000.
WITH numbered AS (
    SELECT file_name, record_id, nullif(fields[1], '') AS report_id,
           (row_number() OVER (PARTITION BY file_name ORDER BY record_id) + 4999) // 5000
               AS chunk_no
    FROM (${export_fields})
    WHERE NOT is_header
)
SELECT file_name, chunk_no, printf('chunk_%04d.csv', chunk_no) AS chunk_name,
       count(*) AS num_records,
       first(report_id ORDER BY record_id) AS first_report_id,
       last(report_id ORDER BY record_id) AS last_report_id
FROM numbered
GROUP BY file_name, chunk_no
