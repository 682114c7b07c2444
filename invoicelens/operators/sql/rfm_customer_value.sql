-- Customers and total value in the RFM view.
SELECT count(*) AS rfm_customers, sum(monetary_net_value) AS rfm_net_value FROM rfm
