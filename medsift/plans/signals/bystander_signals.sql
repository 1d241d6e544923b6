-- Signals that fade without a second drug, which is a signal without the first.
WITH screened AS (
    SELECT *, a >= 3 AND c > 0 AND a * m >= 2 * c * n
              AND (n + m)::HUGEINT * (a * m - c * n) * (a * m - c * n)
                  >= 4::HUGEINT * n * m * (a + c) * (n + m - a - c) AS is_signal
    FROM (
        SELECT *, unnest([k11 + k10, k01]) AS a, unnest([n11 + n10, n01]) AS n,
               unnest([k01 + k00, k00]) AS c, unnest([n01 + n00, n00]) AS m
        FROM (${case_tables})
        WHERE 2 * k10 * n00 < 3 * k00 * n10
    )
)
SELECT one AS drug_name, adverse_event, two AS explaining_drug, k11 + k10 AS num_cases,
       ((k11 + k10) / (n11 + n10)) / ((k01 + k00) / (n01 + n00)) AS prr,
       k10 AS cases_without, (k10 / n10) / (k00 / n00) AS prr_without
FROM screened
GROUP BY ALL
HAVING bool_and(is_signal)
