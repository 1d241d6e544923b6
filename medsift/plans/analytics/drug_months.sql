-- Each drug's counts in every month from its first to its last.
WITH counts AS (
    SELECT drug_name, year(received_on) * 12 + month(received_on) - 1 AS month_no,
           count(*) AS n, count(*) FILTER (severity = 'Severe') AS severe
    FROM (${derived_history})
    WHERE report_id IS NOT NULL AND drug_name IS NOT NULL AND received_on IS NOT NULL
    GROUP BY drug_name, month_no
), calendar AS (
    SELECT drug_name, unnest(range(min(month_no), max(month_no) + 1)) AS month_no
    FROM counts
    GROUP BY drug_name
)
SELECT drug_name, printf('%04d-%02d', month_no // 12, month_no % 12 + 1) AS report_month,
       coalesce(n, 0) AS num_reports, coalesce(severe, 0) AS num_severe_reports
FROM calendar LEFT JOIN counts USING (drug_name, month_no)
