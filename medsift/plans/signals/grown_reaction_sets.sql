-- The sets in `smaller` with one later term of `case_terms` added, if they stay frequent.
SELECT report_id, reaction_set || '; ' || term AS reaction_set, term AS last_term,
       set_size + 1 AS set_size
FROM smaller JOIN case_terms USING (report_id)
WHERE term > smaller.last_term
QUALIFY count(*) OVER (PARTITION BY smaller.reaction_set, term) >= greatest(11, all_cases / 1000)
