-- The typed reports in the exports, each column taken from where its file's header names it.
WITH headers AS (
    SELECT file_name, [lower(trim(name, ' ')) FOR name IN if(well_quoted, fields, [text])] AS found,
           (SELECT list(column_name ORDER BY position) FROM (${report_columns})) AS expected
    FROM (${export_fields})
    WHERE is_header
), source AS (
    SELECT * REPLACE ([
        CASE WHEN expected[place] IN found THEN fields[list_position(found, expected[place])]
             WHEN NOT list_contains(expected, ifnull(found[place], '')) THEN fields[place] END
        FOR place IN range(1, len(expected) + 1)
    ] AS fields)
    FROM (${export_fields}) JOIN headers USING (file_name)
)
SELECT * EXCLUDE (record_id, file_name, record_text, header, well_quoted, fields)
FROM (${typed_fields})
WHERE trim(record_text, ' ') <> ''
