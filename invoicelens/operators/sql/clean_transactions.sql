-- The clean layer.
SELECT source_row_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id,
       country, line_value, CASE WHEN is_cancel THEN 1 ELSE 0 END AS is_cancellation,
       CASE WHEN customer_id IS NOT NULL THEN 1 ELSE 0 END AS has_customer, quantity_movement, transaction_status,
       transaction_category, duplicate_rank, CASE WHEN duplicate_rank = 1 THEN 1 ELSE 0 END AS is_primary_record,
       CASE WHEN duplicate_rank > 1 THEN 1 ELSE 0 END AS is_duplicate_candidate
FROM clean
