-- Import records with base64 UTF-8 content.
WITH versions AS (
    SELECT aggregate_name, count(DISTINCT batch_id) AS n_versions FROM registry GROUP BY 1
), latest AS (
    SELECT r.*, v.n_versions, row_number() OVER (PARTITION BY r.aggregate_name
        ORDER BY r.batch_id DESC, r.created_at DESC, r.sql_query DESC NULLS LAST,
                 r.category DESC NULLS LAST) AS lrn
    FROM registry r JOIN versions v USING (aggregate_name)
)
SELECT aggregate_name, '/exports/aggregates/' || aggregate_name AS path, 'SOURCE' AS format, 'SQL' AS language,
    to_base64(encode(sql_query)) AS content, true AS overwrite
FROM latest WHERE lrn = 1 AND sql_query IS NOT NULL
