-- Bracketed body of each equation.
SELECT file_name, line_no,
    CASE WHEN equations IS NULL THEN NULL
         WHEN NOT regexp_matches(equations, '[()]') THEN equations
         WHEN len(regexp_extract_all(equations, '\(([^()]*)\)', 1)) = 0 THEN NULL
         ELSE array_to_string(list_transform(regexp_extract_all(equations, '\(([^()]*)\)', 1),
                              lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), ' + ') END AS body
FROM equations
