-- The four running indicators in one table of common columns.
SELECT 'population_at_risk' AS collection, * RENAME (age_group AS group_key)
FROM (${population_at_risk})
UNION ALL BY NAME
SELECT 'mean_severity_by_age' AS collection, * RENAME (age_group AS group_key)
FROM (${mean_severity_by_age})
UNION ALL BY NAME
SELECT 'reports_by_manufacturer' AS collection, * RENAME (manufacturer AS group_key)
FROM (${reports_by_manufacturer})
UNION ALL BY NAME
SELECT 'risk_by_manufacturer' AS collection, * RENAME (manufacturer AS group_key)
FROM (${risk_by_manufacturer})
