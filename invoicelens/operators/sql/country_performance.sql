-- Merchandise measures per display country.
SELECT country_name, CASE WHEN is_domestic = 1 THEN 'Domestic' ELSE 'International' END AS market_type,
       gross AS gross_merchandise_sales, impact AS cancellation_impact, gross + impact AS net_merchandise_sales,
       paid AS paid_units_sold, orders AS standard_sales_orders, round(gross / nullif(orders, 0), 2) AS average_order_value,
       round(abs(impact) * 100 / nullif(gross, 0), 2) AS cancellation_value_rate_pct,
       round((gross + impact) * 100 / nullif(sum(gross + impact) OVER (), 0), 2) AS net_sales_share_pct
FROM (
    SELECT k.country_name, k.is_domestic,
           sum(CASE WHEN transaction_status = 'Standard Transaction' THEN line_value ELSE 0 END) AS gross,
           sum(CASE WHEN transaction_status = 'Cancellation' THEN line_value ELSE 0 END) AS impact,
           sum(CASE WHEN transaction_status = 'Standard Transaction' AND unit_price > 0 THEN quantity ELSE 0 END) AS paid,
           count(DISTINCT CASE WHEN transaction_status = 'Standard Transaction' AND line_value > 0 THEN invoice_no END) AS orders
    FROM mf JOIN d_country k USING (country_key) GROUP BY 1, 2)
