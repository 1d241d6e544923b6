-- Cases per manufacturer, drug and reaction in the first quarter of 2026 and up to its end.
WITH cases AS (
    SELECT manufacturer, drug_name, trim(piece, ' ') AS reaction, report_id,
           min(received_on) AS day, bool_or(severity = 'Severe') AS severe
    FROM ((${derived_history}) UNION ALL BY NAME (${derived_feed})),
         unnest(string_split(reactions, ';')) AS pieces(piece)
    WHERE report_id IS NOT NULL AND received_on <= '2026-03-31' AND reaction != ''
    GROUP BY ALL
)
SELECT manufacturer, drug_name, reaction,
       count(*) FILTER (severe AND day >= '2026-01-01') AS period_severe,
       count(*) FILTER (NOT severe AND day >= '2026-01-01') AS period_non_severe,
       count(*) FILTER (severe) AS cumulative_severe,
       count(*) FILTER (NOT severe) AS cumulative_non_severe, min(day) AS first_received
FROM cases
GROUP BY ALL
