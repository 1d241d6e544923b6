-- The first quarter in which the lower limit of each pair's information component is positive.
WITH used AS (
    SELECT drug_name, adverse_event,
           printf('%04d-Q%d', year(received_on), quarter(received_on)) AS first_quarter
    FROM (${derived_history})
    WHERE report_id IS NOT NULL AND drug_name IS NOT NULL AND adverse_event IS NOT NULL
      AND received_on IS NOT NULL
), to_date AS (
    SELECT DISTINCT *,
           count(*) OVER (PARTITION BY drug_name, adverse_event ORDER BY first_quarter)
               AS num_reports,
           count(*) OVER (PARTITION BY drug_name ORDER BY first_quarter)
           * count(*) OVER (PARTITION BY adverse_event ORDER BY first_quarter)
           / count(*) OVER (ORDER BY first_quarter) AS expected_reports
    FROM used
)
SELECT *, log2((num_reports + 0.5) / (expected_reports + 0.5))
          - 3.3 * pow(num_reports + 0.5, -0.5) - 2 * pow(num_reports + 0.5, -1.5) AS ic_lower
FROM to_date
WHERE ic_lower > 0
QUALIFY first_quarter = min(first_quarter) OVER (PARTITION BY drug_name, adverse_event)
