-- Calendar dimension.
SELECT * FROM d_date
