-- Each cancelled merchandise line with its best earlier sale, found among all of them.
SELECT c.source_row_id AS cancellation_row_id, c.invoice_no, u.customer_id, c.stock_code,
       -CAST(c.quantity AS BIGINT) AS cancelled_units, c.line_value AS cancelled_value,
       CASE WHEN s.source_row_id IS NULL THEN 'NONE' WHEN s.quantity = -c.quantity THEN 'FULL' ELSE 'PARTIAL' END
           AS match_type,
       s.source_row_id AS origin_row_id, s.invoice_no AS origin_invoice_no, CAST(s.quantity AS BIGINT) AS origin_units,
       date_diff('day', CAST(s.invoice_datetime AS DATE), CAST(c.invoice_datetime AS DATE)) AS days_to_cancellation
FROM mf c JOIN d_customer u USING (customer_key)
LEFT JOIN mf s ON s.customer_key = c.customer_key AND u.is_identified = 1 AND s.stock_code = c.stock_code
     AND s.transaction_status = 'Standard Transaction' AND s.line_value > 0
     AND s.invoice_datetime <= c.invoice_datetime AND c.quantity < 0 AND s.quantity >= -c.quantity
WHERE c.transaction_status = 'Cancellation'
QUALIFY row_number() OVER (PARTITION BY c.source_row_id
                           ORDER BY (s.quantity = -c.quantity) DESC NULLS LAST, s.invoice_datetime DESC NULLS LAST,
                                    s.source_row_id DESC NULLS LAST) = 1
