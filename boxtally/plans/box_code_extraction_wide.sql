-- Codes as evaluation reads them.
SELECT file_name, line_no,
    coalesce(regexp_extract_all(regexp_replace(equations, '[A-Za-z0-9]+\s*\(', '(', 'g'), '[A-Za-z][A-Za-z£]*[0-9][A-Za-z0-9]*'), []) AS codes
FROM equations
