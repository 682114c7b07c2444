-- Candidate non-merchandise codes by code and description.
SELECT stock_code, description, total_rows, distinct_invoices, total_quantity, total_positive_value,
       total_negative_value, total_net_value, missing_customer_ids FROM (
    SELECT t.stock_code, lower(strip_accents(t.description)) AS k, min(t.description) AS description,
           count(*) AS total_rows, count(DISTINCT t.invoice_no) AS distinct_invoices, sum(t.quantity) AS total_quantity,
           sum(CASE WHEN t.quantity * t.unit_price > 0 THEN t.quantity * t.unit_price ELSE 0 END) AS total_positive_value,
           sum(CASE WHEN t.quantity * t.unit_price < 0 THEN t.quantity * t.unit_price ELSE 0 END) AS total_negative_value,
           sum(t.quantity * t.unit_price) AS total_net_value,
           count(*) FILTER (WHERE t.customer_id IS NULL) AS missing_customer_ids
    FROM typed t JOIN retail_lines r ON r.raw_row_id = t.source_row_id
    WHERE regexp_full_match(trim(r.stock_code_raw), '[A-Za-z ]+') OR starts_with(lower(trim(r.stock_code_raw)), 'gift_')
       OR upper(trim(r.stock_code_raw)) = 'C2'
    GROUP BY 1, 2)
