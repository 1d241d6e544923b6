-- Outcomes whose first version is a delivered one, after the case's first and after the history.
WITH versions AS (
    SELECT report_id, arrival_id, COLUMNS('^is_'),
           row_number() OVER (
               PARTITION BY report_id ORDER BY received_on NULLS FIRST, arrival_id NULLS FIRST
           ) AS place
    FROM ((${derived_history}) UNION ALL BY NAME (${derived_feed}))
    WHERE report_id IS NOT NULL
), first_flagged AS (
    FROM (UNPIVOT versions ON COLUMNS('^is_') INTO NAME new_outcome VALUE flagged)
    WHERE flagged
    QUALIFY place = min(place) OVER (PARTITION BY report_id, new_outcome)
)
SELECT report_id, new_outcome, arrival_id
FROM first_flagged f
WHERE place > 1 AND NOT EXISTS (
    FROM versions v WHERE v.report_id = f.report_id AND v.arrival_id IS NULL AND v.place >= f.place
)
