-- Aggregates whose latest definition has no text.
WITH versions AS (
    SELECT aggregate_name, count(DISTINCT batch_id) AS n_versions FROM registry GROUP BY 1
), latest AS (
    SELECT r.*, v.n_versions, row_number() OVER (PARTITION BY r.aggregate_name
        ORDER BY r.batch_id DESC, r.created_at DESC, r.sql_query DESC NULLS LAST,
                 r.category DESC NULLS LAST) AS lrn
    FROM registry r JOIN versions v USING (aggregate_name)
)
SELECT l.aggregate_name, l.batch_id, l.created_at,
    EXISTS (SELECT 1 FROM registry r WHERE r.aggregate_name = l.aggregate_name AND r.sql_query IS NOT NULL) AS has_older_text
FROM latest l WHERE lrn = 1 AND sql_query IS NULL
