-- Positions delivered more than once, with first and last loads.
WITH r AS (
    SELECT *,
        row_number() OVER (PARTITION BY position_id ORDER BY loaded_at DESC, sum_numeric_position DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY position_id) AS n_rows,
        min(loaded_at) OVER (PARTITION BY position_id) AS first_loaded_at
    FROM positions
), d AS (
    SELECT position_id, count(DISTINCT sum_numeric_position) AS n_amounts FROM positions GROUP BY 1
)
SELECT r.position_id, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(d.n_amounts AS BIGINT) AS n_amounts,
       r.first_loaded_at, r.loaded_at AS last_loaded_at, r.sum_numeric_position AS last_amount
FROM r JOIN d USING (position_id) WHERE r.rn = 1 AND r.n_rows > 1
