-- Registry size and overlap with incoming names.
SELECT CAST((SELECT count(*) FROM registry) AS BIGINT) AS n_rows,
    CAST((SELECT count(*) FROM equations e JOIN registry r ON r.aggregate_name = e.aggregate_names) AS BIGINT) AS n_duplicate_pairs,
    CAST((SELECT count(DISTINCT aggregate_names) FROM equations WHERE aggregate_names IN (SELECT aggregate_name FROM registry)) AS BIGINT) AS n_duplicate_names,
    (SELECT count(*) FROM equations e JOIN registry r ON r.aggregate_name = e.aggregate_names) > 0 AS any_duplicate
