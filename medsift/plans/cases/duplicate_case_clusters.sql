-- Each id with the smallest and the number of ids that suspected pairs lead to.
WITH RECURSIVE links AS (
    SELECT unnest([report_id_a, report_id_b]) AS origin,
           unnest([report_id_b, report_id_a]) AS target
    FROM (${suspected_duplicate_pairs})
), reachable AS (
    SELECT DISTINCT report_id, report_id AS reached FROM adverse_reports WHERE report_id IS NOT NULL
    UNION
    SELECT report_id, target FROM reachable JOIN links ON origin = reached
)
SELECT report_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY report_id
