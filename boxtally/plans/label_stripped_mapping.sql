-- The mapping with labels stripped.
SELECT boxc, table_c, row_map, col, z, regexp_replace(met, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS met, regexp_replace(cud, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS cud, regexp_replace(tya, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS tya, regexp_replace(mcy, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS mcy, regexp_replace(bas, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS bas, regexp_replace(cps, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS cps, regexp_replace(rcp, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS rcp, regexp_replace(rpr, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS rpr, regexp_replace(mcb, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS mcb, form_name, form_version FROM box_mapping
