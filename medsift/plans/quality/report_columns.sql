-- The report columns in order, with their types.
SELECT row_number() OVER () AS position, column_name, column_type
FROM (DESCRIBE adverse_reports)
