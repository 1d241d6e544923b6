-- The thirteen analysis columns of every report.
SELECT report_id, report_date, drug_name, drug_class, adverse_event, severity, outcome,
       age_group, country, manufacturer, is_fatal, is_hospitalized, seriousness_score
FROM (${derived_history})
