-- Customer dimension.
SELECT * FROM d_customer
