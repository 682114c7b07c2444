-- The RFM view.
SELECT * FROM rfm
