-- Every data record of the exports with its fields, by position, as typed report columns.
WITH source AS (${export_fields})
FROM (${typed_fields})
