-- The two-by-two table, reporting ratio and verdict of each pair in a relation `pairs`.
SELECT *, (a / (a + b)) / (nullif(c, 0) / (c + d)) AS prr,
       (a + b + c + d) * (a * d - b * c) * (a * d - b * c) AS chi_dividend,
       (a + b) * (c + d) * (a + c) * (b + d) AS chi_divisor,
       a >= 3 AND c > 0 AND a * (c + d) >= 2 * c * (a + b)
           AND chi_divisor > 0 AND chi_dividend >= 4 * chi_divisor AS is_signal
FROM (
    SELECT drug_name, adverse_event, a, sum(a) OVER (PARTITION BY drug_name) - a AS b,
           sum(a) OVER (PARTITION BY adverse_event) - a AS c, sum(a) OVER () - a - b - c AS d
    FROM (SELECT drug_name, adverse_event, a FROM pairs)
)
