-- Merchandise measures per month.
SELECT m.year_month_label, gross AS gross_merchandise_sales, impact AS merchandise_cancellation_impact,
       gross + impact AS net_merchandise_sales, orders AS completed_orders,
       round(gross / nullif(orders, 0), 2) AS average_order_value,
       round(abs(impact) * 100 / nullif(gross, 0), 2) AS cancellation_value_rate_pct, c.period_coverage
FROM (
    SELECT d.year_month_label,
           sum(CASE WHEN transaction_status = 'Standard Transaction' THEN line_value ELSE 0 END) AS gross,
           sum(CASE WHEN transaction_status = 'Cancellation' THEN line_value ELSE 0 END) AS impact,
           count(DISTINCT CASE WHEN transaction_status = 'Standard Transaction' AND line_value > 0 THEN invoice_no END) AS orders
    FROM mf JOIN d_date d USING (date_key) GROUP BY 1) m
LEFT JOIN (SELECT year_month_label,
                  CASE WHEN min(full_date) = date_trunc('month', min(full_date)) AND max(full_date) = last_day(max(full_date))
                       THEN 'Complete' ELSE 'Partial' END AS period_coverage
           FROM d_date GROUP BY 1) c USING (year_month_label)
