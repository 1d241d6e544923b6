-- Five screenings, each of the pairs that the one before left unflagged.
WITH pass_1 AS (WITH pairs AS (${pair_counts}) ${screened_pairs}),
pass_2 AS (WITH pairs AS (FROM pass_1 WHERE NOT is_signal) ${screened_pairs}),
pass_3 AS (WITH pairs AS (FROM pass_2 WHERE NOT is_signal) ${screened_pairs}),
pass_4 AS (WITH pairs AS (FROM pass_3 WHERE NOT is_signal) ${screened_pairs}),
pass_5 AS (WITH pairs AS (FROM pass_4 WHERE NOT is_signal) ${screened_pairs})
SELECT drug_name, adverse_event, found_in_round, a AS num_reports, prr
FROM (
    SELECT *, 1 AS found_in_round FROM pass_1
    UNION ALL SELECT *, 2 FROM pass_2
    UNION ALL SELECT *, 3 FROM pass_3
    UNION ALL SELECT *, 4 FROM pass_4
    UNION ALL SELECT *, 5 FROM pass_5
)
WHERE is_signal
