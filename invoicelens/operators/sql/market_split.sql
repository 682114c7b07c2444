-- Domestic versus international.
SELECT market_type, count(*) AS countries, sum(gross) AS gross_merchandise_sales, sum(net) AS net_merchandise_sales,
       sum(orders) AS standard_sales_orders, round(sum(net) * 100 / nullif(sum(sum(net)) OVER (), 0), 2) AS net_sales_share_pct
FROM (
    SELECT k.country_name, CASE WHEN k.is_domestic = 1 THEN 'Domestic' ELSE 'International' END AS market_type,
           sum(CASE WHEN transaction_status = 'Standard Transaction' THEN line_value ELSE 0 END) AS gross,
           sum(CASE WHEN transaction_status IN ('Standard Transaction', 'Cancellation') THEN line_value ELSE 0 END) AS net,
           count(DISTINCT CASE WHEN transaction_status = 'Standard Transaction' AND line_value > 0 THEN invoice_no END) AS orders
    FROM mf JOIN d_country k USING (country_key) GROUP BY 1, 2)
GROUP BY 1
