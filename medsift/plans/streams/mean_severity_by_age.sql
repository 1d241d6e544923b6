-- Mean seriousness of delivered reports per age group.
SELECT age_group, avg(seriousness_score) AS mean_severity
FROM (${derived_feed})
GROUP BY age_group
