-- Staging lines with a negative unit price.
SELECT source_row_id AS raw_row_id, invoice_no, stock_code, description, quantity, unit_price,
       quantity * unit_price AS line_value, customer_id, country
FROM typed WHERE unit_price < 0
