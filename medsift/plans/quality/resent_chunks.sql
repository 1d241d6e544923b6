-- Each chunk with the first chunk that has the same sorted list of rows.
WITH numbered AS (
    SELECT chunk_id, dense_rank() OVER (ORDER BY content) AS row_no
    FROM (
        SELECT chunk_id,
               struct_pack(*COLUMNS(* EXCLUDE (arrival_id, chunk_id, arrived_at))) AS content
        FROM report_feed
    )
), chunks AS (
    SELECT chunk_id, count(*) AS num_rows, list(row_no ORDER BY row_no) AS content
    FROM numbered
    GROUP BY chunk_id
)
SELECT chunk_id, num_rows, min(chunk_id) OVER (PARTITION BY content) AS original_chunk_id,
       original_chunk_id <> chunk_id AS is_resent
FROM chunks
