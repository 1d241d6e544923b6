-- Two ids with rows that agree on drug, event and patient within seven days.
SELECT a.report_id AS report_id_a, b.report_id AS report_id_b,
       min(abs(a.received_on - b.received_on))::INT AS days_apart
FROM (${derived_history}) AS a
JOIN (${derived_history}) AS b
    USING (drug_name, adverse_event, patient_sex, country, patient_age_years, patient_weight_kg)
WHERE a.report_id < b.report_id AND abs(a.received_on - b.received_on) <= 7
  AND NOT isnan(patient_age_years) AND NOT isnan(patient_weight_kg)
GROUP BY a.report_id, b.report_id
