-- Rows, distinct invoices and lines without a customer id in staging.
SELECT count(*) AS imported_rows, count(DISTINCT upper(trim(invoice_no_raw))) AS distinct_invoices,
       count(*) FILTER (WHERE coalesce(trim(customer_id_raw), '') = '') AS missing_customer_ids
FROM retail_lines
