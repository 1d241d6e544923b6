-- Volume, seriousness and recovery by every subset of age group, sex and country.
SELECT ['age_group,patient_sex,country', 'age_group,patient_sex', 'age_group,country', 'age_group',
        'patient_sex,country', 'patient_sex', 'country', 'all']
           [grouping(age_group, patient_sex, country) + 1] AS grouped_by,
       age_group, patient_sex, country, count(report_id) AS num_reports,
       count(report_id) FILTER (severity = 'Severe') AS num_severe_reports,
       avg(seriousness_score) AS mean_severity,
       avg((outcome = 'Recovered')::INT) AS recovery_rate
FROM (${derived_history})
GROUP BY CUBE (age_group, patient_sex, country)
HAVING count(*) > 0
