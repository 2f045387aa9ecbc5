-- Equation text trimmed, white-space runs made one space.
SELECT file_name, line_no, aggregate_names, trim(regexp_replace(equations, '\s+', ' ', 'g')) AS clean FROM equations
