-- Crude and Mantel-Haenszel odds ratios over strata of age group and sex.
WITH used AS (
    SELECT drug_name, adverse_event, dense_rank() OVER (ORDER BY age_group, patient_sex) AS stratum
    FROM (${derived_history})
    WHERE report_id IS NOT NULL AND drug_name IS NOT NULL AND adverse_event IS NOT NULL
), pairs AS (${pair_counts}),
crude AS (
    SELECT drug_name, adverse_event, a AS num_reports, a * d / nullif(b * c, 0) AS crude_ror,
           unnest((SELECT list(DISTINCT stratum) FROM used)) AS stratum
    FROM (${screened_pairs})
    WHERE a >= 3
), tables AS (
    SELECT crude.*, n, coalesce(of_pair, 0) AS a, coalesce(of_drug, 0) - a AS b,
           coalesce(of_event, 0) - a AS c, n - a - b - c AS d
    FROM crude
    JOIN (SELECT stratum, count(*) AS n FROM used GROUP BY ALL) USING (stratum)
    LEFT JOIN (SELECT stratum, drug_name, count(*) AS of_drug FROM used GROUP BY ALL)
        USING (stratum, drug_name)
    LEFT JOIN (SELECT stratum, adverse_event, count(*) AS of_event FROM used GROUP BY ALL)
        USING (stratum, adverse_event)
    LEFT JOIN (SELECT *, count(*) AS of_pair FROM used GROUP BY ALL)
        USING (stratum, drug_name, adverse_event)
)
SELECT drug_name, adverse_event, num_reports, crude_ror,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_ror
FROM tables
GROUP BY ALL
