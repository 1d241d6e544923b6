-- Hospitalization and fatality rates with their 95% Wilson limits.
WITH flags AS (
    SELECT drug_name, report_id, unnest(['hospitalization', 'fatality']) AS rate_name,
           unnest([is_hospitalized, is_fatal]) AS flag
    FROM (${derived_history})
), counts AS (
    SELECT drug_name, rate_name, count(flag) AS n, count(*) FILTER (flag) AS k, 1.96::DOUBLE AS z
    FROM flags
    GROUP BY drug_name, rate_name
    HAVING count(report_id) > 10
)
SELECT drug_name, rate_name, n AS num_known, k AS num_true, k / nullif(n, 0) AS rate,
       CASE WHEN n = 0 THEN NULL WHEN k = 0 THEN 0
            ELSE (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z)
       END AS lower_limit,
       CASE WHEN n = 0 THEN NULL WHEN k = n THEN 1
            ELSE (k + z * z / 2 + z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z)
       END AS upper_limit
FROM counts
