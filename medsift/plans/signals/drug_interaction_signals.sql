-- Cases of two drugs with an event, against the sum of the drugs' separate excess odds.
WITH odds AS (
    SELECT *, if(n10 = 0, 0, k10 / nullif(n10 - k10, 0)) AS oa,
           if(n01 = 0, 0, k01 / nullif(n01 - k01, 0)) AS ob,
           if(n00 = 0, 0, k00 / nullif(n00 - k00, 0)) AS o0,
           greatest(oa, o0) + greatest(ob, o0) - o0 AS s
    FROM (${case_tables})
    WHERE one < two AND k11 >= 3
)
SELECT one AS drug_a, two AS drug_b, adverse_event, k11 AS num_cases, n11 AS num_exposed,
       if(oa + ob + o0 IS NULL, n11, n11 * s / (1 + s)) AS expected_cases,
       (k11 + 0.5) / (expected_cases + 0.5) AS interaction_ratio,
       interaction_ratio * exp(-1.96 / sqrt(k11)) AS ratio_lower, ratio_lower > 1 AS is_signal
FROM odds
