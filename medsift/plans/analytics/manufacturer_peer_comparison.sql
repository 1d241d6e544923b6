-- Each manufacturer's share of severe reports against the other makers of a drug.
WITH makers AS (
    SELECT drug_name, manufacturer, count(*) AS n, count(*) FILTER (severity = 'Severe') AS severe
    FROM (${derived_history})
    WHERE report_id IS NOT NULL
    GROUP BY drug_name, manufacturer
)
SELECT own.drug_name, own.manufacturer, own.n AS num_reports, sum(peer.n)::BIGINT AS peer_reports,
       own.severe / own.n AS severe_share, sum(peer.severe) / sum(peer.n) AS peer_severe_share,
       severe_share / nullif(peer_severe_share, 0) AS severe_ratio
FROM makers AS own
JOIN makers AS peer ON peer.drug_name = own.drug_name AND peer.manufacturer <> own.manufacturer
GROUP BY own.drug_name, own.manufacturer, own.n, own.severe
HAVING own.n > 10 AND peer_reports > 10
