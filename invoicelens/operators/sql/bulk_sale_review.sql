-- Sales above the third quartile plus three interquartile ranges of their product's quantities.
SELECT s.source_row_id, s.invoice_no, s.invoice_datetime, u.customer_id, s.stock_code, s.quantity, s.line_value,
       l.quantity_limit, round(s.line_value * 100 / nullif(l.product_value, 0), 2) AS product_sales_share_pct,
       coalesce(x.cancelled_units, 0) AS cancelled_units
FROM mf s JOIN d_customer u USING (customer_key)
JOIN (SELECT stock_code, q3 + 3 * (q3 - q1) AS quantity_limit, product_value FROM (
          SELECT stock_code, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3,
                 sum(line_value) AS product_value
          FROM mf WHERE transaction_status = 'Standard Transaction' AND line_value > 0 GROUP BY 1)) l USING (stock_code)
LEFT JOIN (
    SELECT origin_row_id, sum(units) AS cancelled_units FROM (
        SELECT -CAST(c.quantity AS BIGINT) AS units,
               arg_max(o.source_row_id, ((o.quantity = -c.quantity)::INT, o.invoice_datetime, o.source_row_id)) AS origin_row_id
        FROM mf c JOIN d_customer k ON k.customer_key = c.customer_key AND k.is_identified = 1
        JOIN mf o ON o.customer_key = c.customer_key AND o.stock_code = c.stock_code AND o.line_value > 0
             AND o.transaction_status = 'Standard Transaction' AND o.invoice_datetime <= c.invoice_datetime
             AND c.quantity < 0 AND o.quantity >= -c.quantity
        WHERE c.transaction_status = 'Cancellation' GROUP BY c.source_row_id, c.quantity) GROUP BY 1) x
    ON x.origin_row_id = s.source_row_id
WHERE s.transaction_status = 'Standard Transaction' AND s.line_value > 0 AND s.quantity > l.quantity_limit
