-- The feed with its derived columns.
WITH source AS (FROM report_feed)
${derived_columns}
