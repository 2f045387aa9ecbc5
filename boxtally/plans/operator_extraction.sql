-- Distinct arithmetic symbols per row.
SELECT file_name, line_no, coalesce(list_sort(list_distinct(regexp_extract_all(equations, '[-+*/]'))), []) AS operators FROM equations
