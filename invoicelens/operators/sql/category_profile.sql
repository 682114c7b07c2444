-- Rows, invoices, quantity and value per transaction category over staging.
SELECT transaction_category, count(*) AS total_rows, count(DISTINCT invoice_no) AS distinct_invoices,
       sum(quantity) AS total_quantity,
       sum(CASE WHEN line_value > 0 THEN line_value ELSE 0 END) AS total_positive_value,
       sum(CASE WHEN line_value < 0 THEN line_value ELSE 0 END) AS total_negative_value,
       sum(line_value) AS total_net_value
FROM categorised GROUP BY 1
