-- Every fact line of the two products with the largest cancellation exposure.
SELECT f.source_row_id, f.stock_code, f.item_description, f.invoice_no, f.invoice_datetime, f.transaction_status,
       f.quantity, f.unit_price, f.line_value, c.customer_label, k.country_name
FROM fi f JOIN d_customer c USING (customer_key) JOIN d_country k USING (country_key)
WHERE f.stock_code IN (
    SELECT stock_code FROM mf GROUP BY 1
    HAVING sum(CASE WHEN transaction_status = 'Cancellation' THEN line_value ELSE 0 END) < 0
    ORDER BY abs(sum(CASE WHEN transaction_status = 'Cancellation' THEN line_value ELSE 0 END)) DESC, stock_code LIMIT 2)
