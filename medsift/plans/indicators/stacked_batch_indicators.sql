-- The eleven batch indicators in one table of common columns.
SELECT 'signal_detection' AS collection, drug_name AS key1, adverse_event AS key2,
       num_reports AS count_value, mean_severity, signal_score AS score_or_rate
FROM (${signal_detection})
UNION ALL
SELECT 'top_drugs', drug_name, NULL, report_count, NULL, NULL
FROM (${top_drugs})
UNION ALL
SELECT 'number_of_reports', drug_name, NULL, num_reports, NULL, NULL
FROM (${number_of_reports})
UNION ALL
SELECT 'severe_reports', drug_name, NULL, num_severe_reports, NULL, NULL
FROM (${severe_reports})
UNION ALL
SELECT 'adverse_events', adverse_event, NULL, event_count, NULL, NULL
FROM (${adverse_events})
UNION ALL
SELECT 'severe_adverse_events', adverse_event, NULL, num_severe_events, NULL, NULL
FROM (${severe_adverse_events})
UNION ALL
SELECT 'monthly_reports', report_month, NULL, num_reports, NULL, NULL
FROM (${monthly_reports})
UNION ALL
SELECT 'severe_monthly_reports', report_month, NULL, num_severe_reports, NULL, NULL
FROM (${severe_monthly_reports})
UNION ALL
SELECT 'risk_score', drug_name, NULL, num_reports, mean_severity, risk_score
FROM (${risk_score})
UNION ALL
SELECT 'hospitalization_by_drug', drug_name, NULL, num_reports, NULL, hospitalization_rate
FROM (${hospitalization_by_drug})
UNION ALL
SELECT 'fatality_by_drug', drug_name, NULL, num_reports, NULL, fatality_rate
FROM (${fatality_by_drug})
