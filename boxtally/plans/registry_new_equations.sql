-- Current equations whose names are not registered.
SELECT aggregate_names, equations, file_name, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY aggregate_names ORDER BY file_name DESC, line_no DESC) AS rn FROM equations)
WHERE rn = 1 AND aggregate_names NOT IN (SELECT aggregate_name FROM registry)
