-- Frequent sets of two to five reactions.
WITH case_terms AS (
    SELECT *, count(DISTINCT report_id) OVER () AS all_cases
    FROM (SELECT DISTINCT report_id, unnest(terms) AS term FROM (${listed_history}))
    WHERE report_id IS NOT NULL
), size_1 AS (
    SELECT report_id, term AS reaction_set, term AS last_term, 1 AS set_size FROM case_terms
),
size_2 AS (WITH smaller AS (FROM size_1) ${grown_reaction_sets}),
size_3 AS (WITH smaller AS (FROM size_2) ${grown_reaction_sets}),
size_4 AS (WITH smaller AS (FROM size_3) ${grown_reaction_sets}),
size_5 AS (WITH smaller AS (FROM size_4) ${grown_reaction_sets})
SELECT reaction_set, set_size, count(*) AS num_cases,
       num_cases / (SELECT max(all_cases) FROM case_terms) AS support
FROM (FROM size_2 UNION ALL FROM size_3 UNION ALL FROM size_4 UNION ALL FROM size_5)
GROUP BY reaction_set, set_size
