-- Staging lines of watched stock codes.
SELECT source_row_id AS raw_row_id, stock_code, invoice_no, description, quantity, invoice_datetime, unit_price,
       quantity * unit_price AS line_value, customer_id, country
FROM typed WHERE stock_code IN (SELECT upper(trim(stock_code_raw)) FROM code_watchlist)
