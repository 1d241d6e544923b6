-- Each manufacturer's intake in every seven-day window.
SELECT arrived_at::DATE - days_back::INT AS window_start, manufacturer,
       count(report_id) AS num_reports,
       count(report_id) FILTER (severity = 'Severe') AS num_severe_reports,
       avg(seriousness_score) AS mean_severity
FROM (SELECT *, unnest(range(7)) AS days_back FROM (${derived_feed}))
GROUP BY window_start, manufacturer
