-- The severe rows of the twenty strongest pairs.
WITH signals AS (
    SELECT drug_name, adverse_event,
           (row_number() OVER (ORDER BY round(signal_score, 8) DESC, drug_name, adverse_event))::INT
               AS signal_rank
    FROM (${signal_detection})
    WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL
)
SELECT signal_rank, drug_name, adverse_event, report_id, report_date, age_group, country,
       manufacturer, seriousness_score, outcome
FROM (${derived_history}) JOIN signals USING (drug_name, adverse_event)
WHERE signal_rank <= 20 AND severity = 'Severe'
