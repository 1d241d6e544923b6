-- The winning version of each case in the history and the feed.
SELECT report_id, received_on, drug_name, adverse_event, seriousness_score, arrival_id
FROM ((${derived_history}) UNION ALL BY NAME (${derived_feed}))
WHERE report_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY report_id
    ORDER BY received_on DESC NULLS LAST, arrival_id DESC NULLS LAST, seriousness_score DESC,
             drug_name DESC NULLS LAST, adverse_event DESC NULLS LAST
) = 1
