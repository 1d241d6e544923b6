-- The typed reports in the exports.
SELECT * EXCLUDE (record_id, file_name, record_text, header, well_quoted, fields)
FROM (${typed_export_records})
WHERE trim(record_text, ' ') <> ''
