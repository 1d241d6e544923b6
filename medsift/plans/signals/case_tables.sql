-- Each two drugs with an event that they share: the cases with and without it, by which are taken.
WITH reports AS (FROM adverse_reports UNION ALL BY NAME FROM report_feed),
listed AS (
    SELECT report_id, suspect_drug AS drug FROM reports WHERE suspect_drug IS NOT NULL
    UNION SELECT report_id, drug_name FROM other_drugs WHERE drug_name IS NOT NULL
), events AS (
    SELECT DISTINCT report_id, primary_reaction AS adverse_event
    FROM reports SEMI JOIN listed USING (report_id)
    WHERE primary_reaction IS NOT NULL
), drugs AS (FROM listed SEMI JOIN events USING (report_id)),
both_drugs AS (
    SELECT report_id, x.drug AS one, y.drug AS two
    FROM drugs x JOIN drugs y USING (report_id)
    WHERE x.drug != y.drug
), by_drug AS (SELECT drug, count(*) AS n FROM drugs GROUP BY ALL),
by_pair AS (
    SELECT drug, adverse_event, count(*) AS k FROM drugs JOIN events USING (report_id) GROUP BY ALL
)
SELECT one, two, t.adverse_event, t.k AS k11, b.n AS n11,
       p.k - k11 AS k10, x.n - n11 AS n10, q.k - k11 AS k01, y.n - n11 AS n01,
       e.k - k11 - k10 - k01 AS k00,
       (SELECT count(DISTINCT report_id) FROM drugs) - n11 - n10 - n01 AS n00
FROM (
    SELECT one, two, adverse_event, count(*) AS k
    FROM both_drugs JOIN events USING (report_id)
    GROUP BY ALL
) t
JOIN (SELECT one, two, count(*) AS n FROM both_drugs GROUP BY ALL) b USING (one, two)
JOIN (SELECT adverse_event, count(*) AS k FROM events GROUP BY ALL) e USING (adverse_event)
JOIN by_drug x ON x.drug = one
JOIN by_drug y ON y.drug = two
JOIN by_pair p ON p.drug = one AND p.adverse_event = t.adverse_event
JOIN by_pair q ON q.drug = two AND q.adverse_event = t.adverse_event
