-- Standard orders per hour.
SELECT invoice_hour, count(DISTINCT invoice_no) AS orders FROM std_orders GROUP BY 1
