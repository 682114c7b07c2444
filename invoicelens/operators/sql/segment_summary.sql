-- Customers and value per segment with shares.
SELECT customer_segment, customers, round(customers * 100.0 / sum(customers) OVER (), 2) AS customer_share_pct,
       net_value, round(net_value * 100 / nullif(sum(net_value) OVER (), 0), 2) AS value_share_pct
FROM (SELECT customer_segment, count(*) AS customers, sum(monetary_net_value) AS net_value FROM rfm GROUP BY 1)
