-- Top 20 products by cancellation exposure.
SELECT * FROM (
    SELECT stock_code, item_description, gross AS gross_merchandise_sales, impact AS cancellation_impact,
           gross + impact AS net_merchandise_sales, paid AS paid_units_sold, cancelled AS cancelled_units,
           orders AS completed_orders, docs AS cancellation_documents,
           round(abs(impact) * 100 / nullif(gross, 0), 2) AS cancellation_value_rate_pct
    FROM (
        SELECT stock_code, item_description,
               sum(CASE WHEN transaction_status = 'Standard Transaction' THEN line_value ELSE 0 END) AS gross,
               sum(CASE WHEN transaction_status = 'Cancellation' THEN line_value ELSE 0 END) AS impact,
               sum(CASE WHEN transaction_status = 'Standard Transaction' AND unit_price > 0 THEN quantity ELSE 0 END) AS paid,
               sum(CASE WHEN transaction_status = 'Cancellation' THEN abs(quantity) ELSE 0 END) AS cancelled,
               count(DISTINCT CASE WHEN transaction_status = 'Standard Transaction' AND line_value > 0 THEN invoice_no END) AS orders,
               count(DISTINCT CASE WHEN transaction_status = 'Cancellation' THEN invoice_no END) AS docs
        FROM mf GROUP BY 1, 2))
WHERE cancellation_impact < 0
ORDER BY abs(cancellation_impact) DESC, stock_code LIMIT 20
