-- Headline merchandise KPIs.
SELECT gross AS gross_merchandise_sales, impact AS merchandise_cancellation_impact,
       gross + impact AS net_merchandise_sales, paid AS paid_units_sold, zero AS zero_price_units,
       orders AS completed_orders,
       round(gross / nullif(orders, 0), 2) AS average_order_value,
       round(abs(impact) * 100 / nullif(gross, 0), 2) AS cancellation_value_rate_pct,
       round((gross + impact) * 100 / nullif(gross, 0), 2) AS net_sales_retention_pct,
       round(paid / nullif(orders, 0), 2) AS avg_paid_units_per_order
FROM (
    SELECT sum(CASE WHEN transaction_status = 'Standard Transaction' THEN line_value ELSE 0 END) AS gross,
           sum(CASE WHEN transaction_status = 'Cancellation' THEN line_value ELSE 0 END) AS impact,
           sum(CASE WHEN transaction_status = 'Standard Transaction' AND unit_price > 0 THEN quantity ELSE 0 END) AS paid,
           sum(CASE WHEN transaction_status = 'Standard Transaction' AND unit_price = 0 THEN quantity ELSE 0 END) AS zero,
           count(DISTINCT CASE WHEN transaction_status = 'Standard Transaction' AND line_value > 0 THEN invoice_no END) AS orders
    FROM mf)
