-- Every export record with its file's header, its fields and whether its quoting is sound.
WITH records AS (
    SELECT *, record_id = min(record_id) OVER file AS is_header,
           arg_min(record_text, record_id) OVER file AS header
    FROM export_records
    WINDOW file AS (PARTITION BY file_name)
), texts AS (
    SELECT *, if(is_header, regexp_replace(record_text, '^\x{FEFF}', ''), record_text) AS text
    FROM records
)
SELECT *, regexp_full_match(text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_quoted,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM texts
