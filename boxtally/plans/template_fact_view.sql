-- Positions as the template rule sees them.
SELECT position_id, loaded_at, bank_group, country, boxc, regexp_replace(table_c, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS tab_value, regexp_replace(met, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS metrics, regexp_replace(cud, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS cud, regexp_replace(tya, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS tya, regexp_replace(mcy, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS main_category, regexp_replace(bas, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS base, regexp_replace(cps, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS cps, regexp_replace(rcp, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS rcp, regexp_replace(rpr, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS rpr, regexp_replace(mcb, '^([^(]*?)\s*\(.*\)\s*$', '\1', 's') AS mcb, sum_numeric_position FROM positions
