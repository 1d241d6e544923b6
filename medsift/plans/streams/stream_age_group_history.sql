-- Each age group's figures over all chunks up to each chunk.
SELECT chunks.chunk_id, age_group,
       count(report_id) AS num_reports, avg(seriousness_score) AS mean_severity
FROM (SELECT DISTINCT chunk_id FROM report_feed) AS chunks
JOIN (${derived_feed}) AS arrived ON arrived.chunk_id <= chunks.chunk_id
GROUP BY chunks.chunk_id, age_group
