-- Zero-price staging lines by type.
SELECT zero_price_type, count(*) AS total_rows, count(DISTINCT invoice_no) AS distinct_invoices,
       count(DISTINCT stock_code) AS distinct_products,
       count(*) FILTER (WHERE description IS NULL) AS missing_descriptions,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_ids, sum(quantity) AS total_quantity
FROM (SELECT *, CASE WHEN is_cancel THEN 'Cancellation' WHEN quantity < 0 THEN 'Negative Non-Cancellation'
                     WHEN quantity > 0 THEN 'Positive Quantity' ELSE 'Zero Quantity' END AS zero_price_type
      FROM typed WHERE unit_price = 0)
GROUP BY 1
