-- Two reactions that share at least three reports of a drug.
WITH used AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, drug_name, list_distinct(terms) AS terms,
           count(*) OVER (PARTITION BY drug_name) AS n
    FROM (${listed_history})
    WHERE report_id IS NOT NULL AND drug_name IS NOT NULL AND len(terms) > 0
), mentions AS (
    SELECT *, count(*) OVER (PARTITION BY drug_name, term) AS of_term
    FROM (SELECT row_no, drug_name, n, unnest(terms) AS term FROM used)
)
SELECT a.drug_name, a.term AS reaction_a, b.term AS reaction_b, count(*) AS num_both,
       a.of_term AS num_a, b.of_term AS num_b, num_both * a.n / (num_a * num_b) AS lift
FROM mentions AS a JOIN mentions AS b ON b.row_no = a.row_no AND a.term < b.term
GROUP BY a.drug_name, a.term, b.term, a.of_term, b.of_term, a.n
HAVING num_both >= 3
