-- Primary zero-price rows by status and movement.
SELECT transaction_status, quantity_movement, count(*) AS total_rows, sum(quantity) AS total_quantity,
       count(DISTINCT invoice_no) AS distinct_invoices, count(*) FILTER (WHERE customer_id IS NOT NULL) AS identified_rows
FROM prim WHERE unit_price = 0 GROUP BY 1, 2
