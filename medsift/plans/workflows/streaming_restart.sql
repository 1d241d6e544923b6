-- Manufacturer risk over the feed, with the count over the lower half of the chunks.
WITH lower_half AS (
    FROM (SELECT DISTINCT chunk_id FROM report_feed)
    QUALIFY ntile(2) OVER (ORDER BY chunk_id) = 1
), at_stop AS (
    SELECT manufacturer, count(report_id) AS reports_at_stop
    FROM report_feed SEMI JOIN lower_half USING (chunk_id)
    GROUP BY manufacturer
)
SELECT risk.*, reports_at_stop
FROM (${risk_by_manufacturer}) AS risk
LEFT JOIN at_stop ON at_stop.manufacturer IS NOT DISTINCT FROM risk.manufacturer
