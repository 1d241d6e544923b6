-- Pairs that meet the screening rule within one age group or sex, but not over all reports.
WITH usable AS (
    FROM (${derived_history})
    WHERE report_id IS NOT NULL AND drug_name IS NOT NULL AND adverse_event IS NOT NULL
), counts AS (
    SELECT drug_name, adverse_event, dimension, subgroup, count(*) AS a
    FROM (UNPIVOT usable ON age_group, patient_sex INTO NAME dimension VALUE subgroup)
    WHERE subgroup != 'Unknown'
    GROUP BY ALL
), two_by_two AS (
    SELECT *, sum(a) OVER (PARTITION BY dimension, subgroup, drug_name) - a AS b,
           sum(a) OVER (PARTITION BY dimension, subgroup, adverse_event) - a AS c,
           sum(a) OVER (PARTITION BY dimension, subgroup) - a - b - c AS d
    FROM counts
)
SELECT drug_name, adverse_event, dimension, subgroup, a AS num_reports,
       (a / (a + b)) / (c / (c + d)) AS prr, overall.prr AS overall_prr
FROM two_by_two JOIN (${disproportionality_signals}) overall USING (drug_name, adverse_event)
WHERE NOT overall.is_signal AND a >= 3 AND c > 0 AND a * (c + d) >= 2 * c * (a + b)
  AND (a + b + c + d) * (a * d - b * c) * (a * d - b * c)
      >= 4 * (a + b) * (c + d) * (a + c) * (b + d)
