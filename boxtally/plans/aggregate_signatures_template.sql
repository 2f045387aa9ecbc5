-- Template signature of every evaluated equation with its bank scope.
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
), members AS (
    SELECT group_name, list_sort(list(DISTINCT member)) AS members FROM bank_groups GROUP BY 1
), scopes AS (
    SELECT c.aggregate_name,
        CASE WHEN strpos(c.equation, 'BSOC') > 0 THEN 'BSOC' WHEN strpos(c.equation, 'HSBB') > 0 THEN 'HSBB' END AS scope
    FROM cur c
), scoped AS (
    SELECT s.aggregate_name, s.scope, coalesce(m.members, []) AS members
    FROM scopes s LEFT JOIN members m ON m.group_name = s.scope
), sig_t0 AS (
    SELECT aggregate_name,
        coalesce(list_sort(list_distinct(list(regexp_replace(table_c, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's')) FILTER (WHERE table_c IS NOT NULL))), []) AS table_c,
        coalesce(list_sort(list_distinct(list(regexp_replace(met, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's')) FILTER (WHERE met IS NOT NULL))), []) AS met,
        coalesce(list_sort(list_distinct(list(regexp_replace(mcy, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's')) FILTER (WHERE mcy IS NOT NULL))), []) AS mcy,
        coalesce(list_sort(list_distinct(list(regexp_replace(bas, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's')) FILTER (WHERE bas IS NOT NULL))), []) AS bas,
        coalesce(list_sort(list_distinct(list(regexp_replace(cud, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's')) FILTER (WHERE cud IS NOT NULL))), []) AS cud,
        coalesce(list_sort(list_distinct(list(regexp_replace(cps, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's')) FILTER (WHERE cps IS NOT NULL))), []) AS cps,
        coalesce(list_sort(list_distinct(list(regexp_replace(rcp, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's')) FILTER (WHERE rcp IS NOT NULL))), []) AS rcp,
        coalesce(list_sort(list_distinct(list(regexp_replace(rpr, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's')) FILTER (WHERE rpr IS NOT NULL))), []) AS rpr,
        coalesce(list_sort(list_distinct(list(regexp_replace(mcb, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's')) FILTER (WHERE mcb IS NOT NULL))), []) AS mcb
    FROM resolved GROUP BY 1
), sig_template AS (
    SELECT g.*, sc.scope, sc.members FROM sig_t0 g JOIN scoped sc USING (aggregate_name)
)
SELECT aggregate_name, table_c AS tab_value, met AS metrics, mcy AS main_category, bas AS base, cud AS cud, cps AS cps, rcp AS rcp, rpr AS rpr, mcb AS mcb, scope, members AS bank_groups
FROM sig_template
