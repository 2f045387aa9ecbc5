-- Stored form of every non-null equation.
SELECT file_name, line_no, aggregate_names, equations AS original_equation,
    list_sort(list_distinct(regexp_extract_all(equations, '[-+*/]'))) AS operators,
    regexp_extract_all(equations, '[A-Za-z]+[0-9]+') AS box_codes,
    'summation' AS execution_order
FROM equations WHERE equations IS NOT NULL
