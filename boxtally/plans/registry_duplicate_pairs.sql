-- Incoming rows paired with registry rows of the same name.
SELECT r.aggregate_name, e.file_name, e.line_no, r.batch_id, r.created_at
FROM equations e JOIN registry r ON r.aggregate_name = e.aggregate_names
