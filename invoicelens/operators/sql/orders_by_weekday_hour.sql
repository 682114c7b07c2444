-- Weekday by hour grid of standard orders.
SELECT *, CASE WHEN orders = max(orders) OVER () THEN 1 ELSE 0 END AS is_busiest FROM (
    SELECT d.day_of_week_number, d.day_name, o.invoice_hour, count(DISTINCT o.invoice_no) AS orders
    FROM std_orders o JOIN d_date d USING (date_key) GROUP BY 1, 2, 3)
