-- Codes written in more than one way across mapping and facts.
WITH vals AS (
    SELECT 'm' AS src, dimension, value FROM box_mapping UNPIVOT (value FOR dimension IN (met, cud, tya, mcy, bas, cps, rcp, rpr, mcb))
    UNION ALL
    SELECT 'p' AS src, dimension, value FROM positions UNPIVOT (value FOR dimension IN (met, cud, tya, mcy, bas, cps, rcp, rpr, mcb))
)
SELECT dimension, code, list_sort(list(DISTINCT value)) AS variants,
    CAST(count(*) FILTER (WHERE src = 'm') AS BIGINT) AS n_mapping_rows,
    CAST(count(*) FILTER (WHERE src = 'p') AS BIGINT) AS n_positions
FROM (SELECT *, regexp_replace(value, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS code FROM vals WHERE value IS NOT NULL)
GROUP BY dimension, code HAVING count(DISTINCT value) > 1
