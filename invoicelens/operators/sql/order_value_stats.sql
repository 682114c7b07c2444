-- Paid standard order values: count, mean, median, min, max.
SELECT count(*) AS standard_sales_orders, round(avg(v), 2) AS mean_order_value, round(median(v), 2) AS median_order_value,
       min(v) AS minimum_order_value, max(v) AS maximum_order_value
FROM (SELECT invoice_no, sum(line_value) AS v FROM mf
      WHERE transaction_status = 'Standard Transaction' AND line_value > 0 GROUP BY 1)
