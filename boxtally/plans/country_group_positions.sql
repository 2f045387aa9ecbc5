-- Positions of the EU27 group's counterparties.
SELECT position_id, reporting_date, loaded_at, bank_group, country, table_c, boxc, sum_numeric_position
FROM positions WHERE country IN (SELECT country FROM country_groups WHERE group_name = 'EU27')
