-- Faulty export records with the first reason that applies.
WITH checked AS (
    SELECT *, CASE
        WHEN fields[3] <> '' AND year IS NULL THEN 'year'
        WHEN fields[4] <> '' AND month IS NULL THEN 'month'
        WHEN fields[8] <> '' AND is_fatal IS NULL THEN 'is_fatal'
        WHEN fields[9] <> '' AND is_hospitalized IS NULL THEN 'is_hospitalized'
        WHEN fields[10] <> '' AND is_life_threat IS NULL THEN 'is_life_threat'
        WHEN fields[11] <> '' AND is_disabling IS NULL THEN 'is_disabling'
        WHEN fields[15] <> '' AND patient_recovered IS NULL THEN 'patient_recovered'
        WHEN fields[16] <> '' AND num_reactions IS NULL THEN 'num_reactions'
        WHEN fields[23] <> '' AND num_drugs IS NULL THEN 'num_drugs'
        WHEN fields[25] <> '' AND patient_age_years IS NULL THEN 'patient_age_years'
        WHEN fields[28] <> '' AND patient_weight_kg IS NULL THEN 'patient_weight_kg'
        WHEN fields[30] <> '' AND report_age_days IS NULL THEN 'report_age_days'
    END AS first_unfit
    FROM (${typed_export_records})
)
SELECT record_id, file_name,
       CASE WHEN NOT well_quoted THEN 'quoting'
            WHEN record_text = header THEN 'repeated_header'
            WHEN len(fields) <> 30 THEN 'field_count'
            WHEN first_unfit IS NOT NULL THEN 'type'
            WHEN report_id IS NULL THEN 'missing_id' END AS reason,
       if(reason = 'type', first_unfit, NULL) AS bad_column
FROM checked
WHERE reason IS NOT NULL
