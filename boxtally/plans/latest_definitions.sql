-- Latest registry row per aggregate.
WITH versions AS (
    SELECT aggregate_name, count(DISTINCT batch_id) AS n_versions FROM registry GROUP BY 1
), latest AS (
    SELECT r.*, v.n_versions, row_number() OVER (PARTITION BY r.aggregate_name
        ORDER BY r.batch_id DESC, r.created_at DESC, r.sql_query DESC NULLS LAST,
                 r.category DESC NULLS LAST) AS lrn
    FROM registry r JOIN versions v USING (aggregate_name)
)
SELECT aggregate_name, equation, sql_query, batch_id, created_at, category, CAST(n_versions AS BIGINT) AS n_versions
FROM latest WHERE lrn = 1
