-- Each drug's five nearest drugs by the cosine of their event counts.
WITH profiles AS (
    SELECT *, sum(a * a) OVER drug AS squared_norm
    FROM (${pair_counts})
    WINDOW drug AS (PARTITION BY drug_name)
    QUALIFY sum(a) OVER drug > 10
), cosines AS (
    SELECT x.drug_name, y.drug_name AS similar_drug, count(*) AS shared_events,
           sum(x.a * y.a) / sqrt(any_value(x.squared_norm * y.squared_norm)) AS similarity
    FROM profiles AS x
    JOIN profiles AS y ON y.adverse_event = x.adverse_event AND y.drug_name <> x.drug_name
    GROUP BY x.drug_name, y.drug_name
)
SELECT drug_name,
       (row_number() OVER (
           PARTITION BY drug_name ORDER BY round(similarity, 8) DESC, similar_drug
       ))::INT AS similarity_rank,
       similar_drug, similarity, shared_events
FROM cosines
QUALIFY similarity_rank <= 5
