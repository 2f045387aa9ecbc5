-- Codes as runs of letters followed by digits.
SELECT file_name, line_no, coalesce(regexp_extract_all(equations, '[A-Za-z]+[0-9]+'), []) AS codes FROM equations
