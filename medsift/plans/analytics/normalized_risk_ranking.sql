-- Drugs ranked by raw and by normalized risk.
WITH scored AS (
    SELECT *, 0.4::DOUBLE * num_reports / max(num_reports) OVER ()
              + 0.6::DOUBLE * mean_severity / 10 AS normalized_score
    FROM (${risk_score})
    WHERE drug_name IS NOT NULL AND num_reports > 10
)
SELECT *, rank() OVER (ORDER BY round(risk_score, 8) DESC) AS raw_rank,
       rank() OVER (ORDER BY round(normalized_score, 8) DESC) AS normalized_rank
FROM scored
