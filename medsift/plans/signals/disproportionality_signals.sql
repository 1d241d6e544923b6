-- Disproportionality measures of each pair with at least three reports.
WITH pairs AS (${pair_counts})
SELECT drug_name, adverse_event, a AS num_reports, prr,
       if(least(b, c, d) > 0, a * d / (b * c), NULL) AS ror,
       ror * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ror_lower,
       ror * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ror_upper,
       chi_dividend / nullif(chi_divisor, 0) AS chi_square, is_signal
FROM (${screened_pairs})
WHERE a >= 3
