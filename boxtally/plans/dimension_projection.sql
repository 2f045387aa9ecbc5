-- Template-profiled mapping columns under template names.
SELECT boxc, table_c AS tab_value, met AS metrics, cud, tya, mcy AS main_category, bas AS base, cps, rcp, rpr, mcb FROM box_mapping
