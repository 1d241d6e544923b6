-- Every data record of a relation `source` with its fields as typed report columns.
WITH data_records AS (
    SELECT *, '^[+-]?\d+$' AS int_form, '^(?i)(true|false)$' AS boolean_form,
           '^(NaN| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *)$' AS double_form
    FROM source
    WHERE NOT is_header
)
SELECT record_id, file_name, record_text, header, well_quoted, fields,
       nullif(fields[1], '') AS report_id,
       nullif(fields[2], '') AS receive_date,
       TRY_CAST(regexp_extract(fields[3], int_form) AS INT) AS "year",
       TRY_CAST(regexp_extract(fields[4], int_form) AS INT) AS "month",
       nullif(fields[5], '') AS "quarter",
       nullif(fields[6], '') AS serious,
       nullif(fields[7], '') AS serious_flags,
       TRY_CAST(regexp_extract(fields[8], boolean_form) AS BOOLEAN) AS is_fatal,
       TRY_CAST(regexp_extract(fields[9], boolean_form) AS BOOLEAN) AS is_hospitalized,
       TRY_CAST(regexp_extract(fields[10], boolean_form) AS BOOLEAN) AS is_life_threat,
       TRY_CAST(regexp_extract(fields[11], boolean_form) AS BOOLEAN) AS is_disabling,
       nullif(fields[12], '') AS reactions,
       nullif(fields[13], '') AS primary_reaction,
       nullif(fields[14], '') AS reaction_outcomes,
       TRY_CAST(regexp_extract(fields[15], boolean_form) AS BOOLEAN) AS patient_recovered,
       TRY_CAST(regexp_extract(fields[16], int_form) AS INT) AS num_reactions,
       nullif(fields[17], '') AS suspect_drug,
       nullif(fields[18], '') AS brand_name,
       nullif(fields[19], '') AS drug_route,
       nullif(fields[20], '') AS drug_indication,
       nullif(fields[21], '') AS manufacturer,
       nullif(fields[22], '') AS pharm_class,
       TRY_CAST(regexp_extract(fields[23], int_form) AS INT) AS num_drugs,
       nullif(fields[24], '') AS drug_count_category,
       TRY_CAST(regexp_extract(fields[25], double_form) AS DOUBLE) AS patient_age_years,
       nullif(fields[26], '') AS age_group,
       nullif(fields[27], '') AS patient_sex,
       TRY_CAST(regexp_extract(fields[28], double_form) AS DOUBLE) AS patient_weight_kg,
       nullif(fields[29], '') AS country,
       TRY_CAST(regexp_extract(fields[30], int_form) AS INT) AS report_age_days
FROM data_records
