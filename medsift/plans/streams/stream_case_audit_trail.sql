-- Each run of equal rows of a case as one version. Rows are compared as lists of their values.
WITH cells AS (
    FROM (
        SELECT report_id AS id, arrival_id AS arrival, arrived_at AS landed,
               COLUMNS(* EXCLUDE (arrival_id, chunk_id, arrived_at))::VARCHAR
        FROM (
            SELECT * REPLACE (
                if(patient_age_years = 0, 0, patient_age_years) AS patient_age_years,
                if(patient_weight_kg = 0, 0, patient_weight_kg) AS patient_weight_kg
            )
            FROM report_feed
        )
        WHERE report_id IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (id, arrival, landed))))
), listed AS (
    SELECT id, arrival, list(cell ORDER BY cid) AS cells, list(name ORDER BY cid) AS names
    FROM cells JOIN pragma_table_info('report_feed') USING (name)
    GROUP BY ALL
), opening AS (
    SELECT *, lag(cells) OVER in_order AS earlier, row_number() OVER in_order AS place,
           count(*) OVER (PARTITION BY id) AS total
    FROM listed
    WINDOW in_order AS (PARTITION BY id ORDER BY arrival)
    QUALIFY earlier IS DISTINCT FROM cells
)
SELECT report_id, (row_number() OVER in_order)::INT AS version_no, arrival_id,
       arrived_at AS valid_from, lead(arrived_at) OVER in_order AS valid_to,
       suspect_drug AS drug_name, primary_reaction AS adverse_event,
       coalesce(lead(place) OVER in_order, total + 1) - place AS num_deliveries,
       if(place > 1, array_to_string(
           [names[i] FOR i IN range(1, 31) IF cells[i] IS DISTINCT FROM earlier[i]], ','
       ), NULL) AS changed_columns
FROM opening JOIN report_feed ON arrival = arrival_id
WINDOW in_order AS (PARTITION BY id ORDER BY arrival)
