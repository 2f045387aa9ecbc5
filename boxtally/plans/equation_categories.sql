-- simple or medium by symbols, and bracket flag.
SELECT file_name, line_no,
    CASE WHEN equations IS NULL THEN NULL WHEN regexp_matches(equations, '[-*/]') THEN 'medium' ELSE 'simple' END AS category,
    regexp_matches(equations, '[{}\[\]()]') AS has_brackets
FROM equations
