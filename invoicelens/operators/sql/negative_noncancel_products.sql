-- Top 20 write-off products by rows.
SELECT total_rows, stock_code, description, total_quantity, distinct_invoices, missing_customer_ids FROM (
    SELECT stock_code, lower(strip_accents(description)) AS k, min(description) AS description,
           count(*) AS total_rows, sum(quantity) AS total_quantity, count(DISTINCT invoice_no) AS distinct_invoices,
           count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_ids
    FROM typed WHERE quantity < 0 AND NOT is_cancel GROUP BY 1, 2)
ORDER BY total_rows DESC, stock_code NULLS FIRST, k NULLS FIRST LIMIT 20
