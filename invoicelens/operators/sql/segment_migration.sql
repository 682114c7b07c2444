-- The RFM view built anew from the lines up to the end of every month, and each customer's segment before.
SELECT year_month_label, coalesce(previous, '(none)') AS previous_segment, segment AS customer_segment,
       count(*) AS customers, sum(net) AS net_value
FROM (
    SELECT *, lag(segment) OVER (PARTITION BY customer_key ORDER BY year_month_label) AS previous FROM (
        SELECT *, CASE WHEN r >= 4 AND f >= 4 AND mo >= 4 THEN 'Champions'
                       WHEN r <= 2 AND (f >= 4 OR mo >= 4) THEN 'At Risk'
                       WHEN r >= 3 AND f >= 4 THEN 'Loyal Customers'
                       WHEN r >= 4 AND orders = 1 THEN 'New Customers'
                       WHEN r >= 3 AND f BETWEEN 2 AND 3 THEN 'Potential Loyalists'
                       WHEN r <= 2 AND f <= 2 AND mo <= 3 THEN 'Hibernating'
                       ELSE 'Regular Customers' END AS segment
        FROM (
            SELECT *, least(5, floor(percent_rank() OVER (PARTITION BY year_month_label ORDER BY last_day) * 5) + 1) AS r,
                   least(5, floor(percent_rank() OVER (PARTITION BY year_month_label ORDER BY orders) * 5) + 1) AS f,
                   least(5, floor(percent_rank() OVER (PARTITION BY year_month_label ORDER BY net) * 5) + 1) AS mo
            FROM (
                SELECT m.year_month_label, f.customer_key,
                       max(CASE WHEN is_order THEN CAST(invoice_datetime AS DATE) END) AS last_day,
                       count(DISTINCT CASE WHEN is_order THEN invoice_no END) AS orders,
                       sum(CASE WHEN transaction_status IN ('Standard Transaction', 'Cancellation') THEN line_value ELSE 0 END)
                           AS net
                FROM (SELECT year_month_label, max(full_date) AS month_end FROM d_date GROUP BY 1) m
                JOIN (SELECT *, coalesce(transaction_status = 'Standard Transaction' AND line_value > 0, false) AS is_order
                      FROM mf) f ON CAST(f.invoice_datetime AS DATE) <= m.month_end
                JOIN d_customer c ON c.customer_key = f.customer_key AND c.is_identified = 1
                GROUP BY 1, 2) WHERE orders > 0)))
GROUP BY 1, 2, 3
