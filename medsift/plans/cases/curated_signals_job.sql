-- Scores and verdicts over one current version per cluster of duplicates, under preferred names.
WITH used AS MATERIALIZED (
    FROM (FROM adverse_reports UNION ALL BY NAME FROM report_feed) WHERE report_id IS NOT NULL
), clusters AS (WITH adverse_reports AS (FROM used) FROM (${duplicate_case_clusters})),
unified AS (WITH adverse_reports AS (FROM used) FROM (${drug_name_cleanup})),
cases AS (
    FROM (${report_upsert}) JOIN clusters USING (report_id)
    QUALIFY row_number() OVER (
        PARTITION BY cluster_id
        ORDER BY received_on DESC NULLS LAST, seriousness_score DESC, report_id
    ) = 1
), pairs AS MATERIALIZED (
    SELECT preferred_name AS drug_name, adverse_event, count(*) AS a,
           sum(cluster_size)::BIGINT AS num_ids, avg(seriousness_score) AS mean_severity
    FROM cases JOIN unified USING (drug_name)
    WHERE adverse_event IS NOT NULL
    GROUP BY preferred_name, adverse_event
)
SELECT drug_name, adverse_event, a AS num_cases, num_ids, mean_severity,
       0.3::DOUBLE * a + 0.7::DOUBLE * mean_severity AS signal_score,
       if(a >= 3, prr, NULL) AS prr, is_signal
FROM pairs JOIN (${screened_pairs}) USING (drug_name, adverse_event, a)
