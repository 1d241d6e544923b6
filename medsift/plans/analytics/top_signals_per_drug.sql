-- Each drug's five strongest pairs.
SELECT drug_name,
       (row_number() OVER (
           PARTITION BY drug_name ORDER BY round(signal_score, 8) DESC, adverse_event
       ))::INT AS signal_rank,
       adverse_event, num_reports, signal_score,
       num_reports / nullif(sum(num_reports) OVER (PARTITION BY drug_name), 0) AS share_of_drug
FROM (${signal_detection})
WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL
QUALIFY signal_rank <= 5
