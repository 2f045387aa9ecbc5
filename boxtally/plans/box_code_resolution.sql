-- Every current equation with the mapping rows of each distinct code.
WITH ranked AS (
    SELECT aggregate_names AS aggregate_name, equations AS equation,
           row_number() OVER (PARTITION BY aggregate_names ORDER BY file_name DESC, line_no DESC) AS rn
    FROM equations
), cur AS (
    SELECT aggregate_name, equation,
           trim(regexp_replace(equation, '\s+', ' ', 'g')) AS clean,
           regexp_replace(equation, '[^()\[\]]', '', 'g') AS br
    FROM ranked WHERE rn = 1
), coded AS (
    SELECT *,
        coalesce(regexp_extract_all(regexp_replace(clean, '[A-Za-z0-9]+\s*\(', '(', 'g'),
                                    '[A-Za-z][A-Za-z£]*[0-9][A-Za-z0-9]*'), []) AS codes,
        coalesce(length(br) = 0 OR (
            list_bool_and(list_transform(range(1, length(br) + 1), lambda i:
                length(regexp_replace(br[1:i], '[^(]', '', 'g')) >= length(regexp_replace(br[1:i], '[^)]', '', 'g'))
                AND length(regexp_replace(br[1:i], '[^\[]', '', 'g')) >= length(regexp_replace(br[1:i], '[^\]]', '', 'g'))))
            AND length(regexp_replace(br, '[^(]', '', 'g')) = length(regexp_replace(br, '[^)]', '', 'g'))
            AND length(regexp_replace(br, '[^\[]', '', 'g')) = length(regexp_replace(br, '[^\]]', '', 'g'))
        ), false) AS balanced
    FROM cur
), eq_codes AS (
    SELECT DISTINCT aggregate_name, unnest(codes) AS boxc FROM coded
), counts AS (
    SELECT e.aggregate_name, count(*) AS n_terms,
           count(*) FILTER (WHERE e.boxc IN (SELECT boxc FROM box_mapping)) AS n_mapped,
           list_sort(list(e.boxc) FILTER (WHERE e.boxc NOT IN (SELECT boxc FROM box_mapping))) AS missing
    FROM eq_codes e GROUP BY 1
), stat AS (
    SELECT c.aggregate_name, c.equation, c.clean,
        coalesce(n.n_terms, 0) AS n_terms, coalesce(n.n_mapped, 0) AS n_mapped,
        coalesce(n.missing, []) AS missing,
        CASE WHEN c.equation IS NULL OR c.clean = '' OR len(c.codes) = 0 OR NOT c.balanced THEN 'invalid'
             WHEN regexp_matches(c.equation, '[-*/]') THEN 'not_simple'
             WHEN coalesce(n.n_mapped, 0) = 0 THEN 'unmapped'
             WHEN n.n_mapped < n.n_terms THEN 'partial'
             ELSE 'ok' END AS status
    FROM coded c LEFT JOIN counts n USING (aggregate_name)
), resolved AS (
    SELECT e.aggregate_name, b.* FROM eq_codes e JOIN box_mapping b USING (boxc)
    WHERE e.aggregate_name IN (SELECT aggregate_name FROM stat WHERE status IN ('ok', 'partial'))
)
SELECT e.aggregate_name, b.boxc, b.table_c, b.row_map, b.col, b.z, b.met, b.cud, b.tya, b.mcy, b.bas,
       b.cps, b.rcp, b.rpr, b.mcb, b.form_name, b.form_version
FROM eq_codes e JOIN box_mapping b USING (boxc)
