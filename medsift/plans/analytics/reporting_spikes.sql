-- Months more than three standard deviations above the twelve before.
WITH baselines AS (
    SELECT *, count(*) OVER year_before AS months, sum(num_reports) OVER year_before AS total,
           12 * sum(num_reports * num_reports) OVER year_before - total * total AS spread
    FROM (${drug_months})
    WINDOW year_before AS (
        PARTITION BY drug_name ORDER BY report_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    )
)
SELECT drug_name, report_month, num_reports, total / 12 AS baseline_mean,
       sqrt(spread) / 12 AS baseline_stddev,
       (num_reports - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM baselines
WHERE months = 12 AND num_reports > 10 AND 12 * num_reports > total
  AND (12 * num_reports - total) * (12 * num_reports - total) > 9 * spread
