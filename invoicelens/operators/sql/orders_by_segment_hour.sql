-- Standard orders by segment, weekday and hour.
SELECT coalesce(r.customer_segment, 'Unsegmented') AS customer_segment, d.day_of_week_number, o.invoice_hour,
       count(DISTINCT o.invoice_no) AS orders, sum(o.gross_merchandise_sales) AS order_value
FROM std_orders o JOIN d_date d USING (date_key) LEFT JOIN rfm r ON r.customer_key = o.customer_key
GROUP BY 1, 2, 3
