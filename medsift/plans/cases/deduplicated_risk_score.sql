-- Drug risk over the latest version of each case.
WITH kept AS (
    SELECT drug_name, seriousness_score, count(*) OVER (PARTITION BY drug_name) AS num_reports
    FROM (${derived_history})
    WHERE report_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report_id
        ORDER BY received_on DESC NULLS LAST, seriousness_score DESC, drug_name DESC NULLS LAST
    ) = 1
)
SELECT drug_name, num_reports, count(*) AS num_cases, avg(seriousness_score) AS mean_severity,
       0.4::DOUBLE * num_cases + 0.6::DOUBLE * mean_severity AS risk_score
FROM kept
GROUP BY drug_name, num_reports
