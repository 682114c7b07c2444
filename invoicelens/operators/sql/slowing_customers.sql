-- Gaps between the order days of each customer, and their present pause.
SELECT r.customer_id, r.customer_segment, r.monetary_net_value, r.recency_days, g.order_days, g.usual AS usual_gap_days,
       g.longest AS longest_gap_days, r.recency_days / g.usual AS overdue_ratio,
       CAST(r.recency_days > g.longest AS INTEGER) AS is_overdue
FROM rfm r
JOIN (SELECT customer_key, count(*) AS order_days, median(gap) AS usual, CAST(max(gap) AS INTEGER) AS longest
      FROM (SELECT customer_key, date_diff('day', lag(d) OVER (PARTITION BY customer_key ORDER BY d), d) AS gap
            FROM (SELECT DISTINCT customer_key, CAST(invoice_datetime AS DATE) AS d FROM mf
                  WHERE transaction_status = 'Standard Transaction' AND line_value > 0))
      GROUP BY 1) g USING (customer_key)
