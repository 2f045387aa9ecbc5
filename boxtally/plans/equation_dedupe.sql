-- Last delivered row per exact aggregate name.
SELECT aggregate_names, equations, file_name, line_no, n_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY aggregate_names ORDER BY file_name DESC, line_no DESC) AS rn,
           count(*) OVER (PARTITION BY aggregate_names) AS n_rows
    FROM equations) WHERE rn = 1
