-- Each spelling with the dominant name one edit away, found by comparing names directly.
WITH spellings AS (
    SELECT suspect_drug AS drug_name, count(*) AS num_rows,
           translate(regexp_replace(trim(suspect_drug, ' '), ' +', ' ', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS clean_name
    FROM adverse_reports
    WHERE suspect_drug IS NOT NULL
    GROUP BY suspect_drug
), names AS (
    SELECT clean_name AS name, length(clean_name) AS size, sum(num_rows) AS weight
    FROM spellings
    GROUP BY clean_name
), preferred AS (
    SELECT a.name AS clean_name, first(b.name ORDER BY b.weight DESC, b.name) AS preferred_name
    FROM names AS a
    JOIN names AS b ON b.weight >= 5 * a.weight AND b.size BETWEEN a.size - 1 AND a.size + 1
    WHERE list_bool_or([
        left(a.name, cut) = left(b.name, cut)
        AND substr(a.name, cut + 1 + (a.size >= b.size)::INT)
            = substr(b.name, cut + 1 + (b.size >= a.size)::INT)
        FOR cut IN range(greatest(a.size, b.size))
    ])
    GROUP BY a.name
)
SELECT drug_name, num_rows, clean_name, coalesce(preferred_name, clean_name) AS preferred_name
FROM spellings LEFT JOIN preferred USING (clean_name)
