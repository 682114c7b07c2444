-- Free lines to known customers per product.
SELECT total_rows, stock_code, description, total_quantity, distinct_invoices, distinct_customers FROM (
    SELECT stock_code, lower(strip_accents(description)) AS k, min(description) AS description,
           count(*) AS total_rows, sum(quantity) AS total_quantity, count(DISTINCT invoice_no) AS distinct_invoices,
           count(DISTINCT customer_id) AS distinct_customers
    FROM typed WHERE unit_price = 0 AND quantity > 0 AND customer_id IS NOT NULL GROUP BY 1, 2)
