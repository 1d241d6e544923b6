-- The history with its derived columns.
WITH source AS (FROM adverse_reports)
${derived_columns}
