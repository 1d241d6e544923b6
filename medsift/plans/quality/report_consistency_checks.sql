-- The number of rows that fail each check.
UNPIVOT (
    SELECT count(*) FILTER (report_id IS NULL) AS missing_id,
           count(*) FILTER (rows_of_id > 1) AS repeated_id,
           count(*) FILTER (receive_date IS NOT NULL AND received_on IS NULL) AS bad_date,
           count(*) FILTER (year <> year(received_on) OR month <> month(received_on))
               AS date_mismatch,
           count(*) FILTER (
               serious <> 'Yes' AND (is_fatal OR is_hospitalized OR is_life_threat OR is_disabling)
           ) AS unmarked_serious,
           count(*) FILTER (is_fatal AND patient_recovered) AS fatal_recovered,
           count(*) FILTER (num_reactions <> len(terms)) AS reaction_count,
           count(*) FILTER (NOT list_contains(terms, trim(primary_reaction, ' ')))
               AS primary_unlisted,
           count(*) FILTER (isnan(patient_age_years) OR patient_age_years NOT BETWEEN 0 AND 120)
               AS bad_age,
           count(*) FILTER (
               isnan(patient_weight_kg) OR patient_weight_kg <= 0 OR patient_weight_kg > 400
           ) AS bad_weight
    FROM (
        SELECT *, count(report_id) OVER (PARTITION BY report_id) AS rows_of_id
        FROM (${listed_history})
    )
) ON COLUMNS(*) INTO NAME check_name VALUE num_failed
