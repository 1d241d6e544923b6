-- Each manufacturer's days from receipt to first delivery, and its overdue severe submissions.
WITH submissions AS (
    SELECT manufacturer, (min(arrived_at)::DATE - received_on)::INT AS delay,
           bool_or(severity = 'Severe') AS is_severe
    FROM (${derived_feed})
    WHERE report_id IS NOT NULL
    GROUP BY manufacturer, report_id, received_on
)
SELECT manufacturer, count(*) AS num_submissions,
       quantile_disc(delay, 0.5) AS median_delay_days, quantile_disc(delay, 0.9) AS p90_delay_days,
       count(*) FILTER (is_severe) AS num_severe,
       count(*) FILTER (is_severe AND delay > 15) AS num_severe_overdue,
       num_severe_overdue / nullif(num_severe, 0) AS overdue_share
FROM submissions
WHERE delay >= 0
GROUP BY manufacturer
