-- Summary of negative-quantity lines outside cancellations.
SELECT count(*) AS total_rows, count(DISTINCT invoice_no) AS distinct_invoices,
       count(DISTINCT stock_code) AS distinct_products,
       count(*) FILTER (WHERE description IS NULL) AS missing_descriptions,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_ids,
       count(*) FILTER (WHERE unit_price = 0) AS zero_price_rows,
       count(*) FILTER (WHERE unit_price <> 0) AS non_zero_price_rows
FROM typed WHERE quantity < 0 AND NOT is_cancel
