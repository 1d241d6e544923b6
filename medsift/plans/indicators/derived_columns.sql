-- The rows of a relation `source` with the report frame's columns and their valid date added.
SELECT *,
       receive_date AS report_date,
       suspect_drug AS drug_name,
       pharm_class AS drug_class,
       primary_reaction AS adverse_event,
       CASE WHEN serious = 'Yes' THEN 'Severe' ELSE 'Non-Severe' END AS severity,
       CASE WHEN patient_recovered THEN 'Recovered' ELSE 'Not Recovered' END AS outcome,
       (4 * (is_fatal IS TRUE)::INT + 3 * (is_life_threat IS TRUE)::INT
        + 2 * (is_hospitalized IS TRUE)::INT + (is_disabling IS TRUE)::INT)::DOUBLE
           AS seriousness_score,
       CASE WHEN regexp_full_match(receive_date, '\d{4}-\d{2}-\d{2}') AND receive_date >= '0001'
            THEN TRY_CAST(receive_date AS DATE) END AS received_on
FROM source
