-- The monthly series of each drug with more than ten reports.
SELECT *, (sum(num_reports) OVER months)::BIGINT AS cumulative_reports,
       avg(num_reports) OVER (months ROWS 11 PRECEDING) AS moving_mean,
       lag(num_reports, 12) OVER months AS reports_year_before
FROM (${drug_months})
WINDOW months AS (PARTITION BY drug_name ORDER BY report_month)
QUALIFY sum(num_reports) OVER (PARTITION BY drug_name) > 10
