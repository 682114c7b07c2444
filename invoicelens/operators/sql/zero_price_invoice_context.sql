-- Invoices holding a free line to a known customer: all their lines.
SELECT upper(invoice_no) AS invoice_no, count(*) AS total_lines,
       count(*) FILTER (WHERE unit_price > 0) AS positive_price_lines,
       count(*) FILTER (WHERE unit_price = 0) AS zero_price_lines,
       sum(quantity * unit_price) AS invoice_value
FROM typed
WHERE upper(invoice_no) IN (SELECT upper(invoice_no) FROM typed
                            WHERE unit_price = 0 AND quantity > 0 AND customer_id IS NOT NULL)
GROUP BY 1
