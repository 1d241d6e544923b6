-- Every delivered report as a report frame row.
SELECT arrival_id, arrived_at::DATE AS arrival_date,
       report_id, report_date, drug_name, drug_class, adverse_event, severity, outcome,
       age_group, country, manufacturer, is_fatal, is_hospitalized, seriousness_score
FROM (${derived_feed})
