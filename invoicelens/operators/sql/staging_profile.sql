-- Profile of the typed staging rows.
SELECT count(*) AS total_rows, count(DISTINCT invoice_no) AS distinct_invoices,
       count(DISTINCT stock_code) AS distinct_products, count(DISTINCT customer_id) AS identified_customers,
       count(DISTINCT lower(strip_accents(country))) AS distinct_countries,
       min(invoice_datetime) AS first_invoice_at, max(invoice_datetime) AS last_invoice_at,
       count(*) FILTER (WHERE description IS NULL) AS missing_descriptions,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_ids
FROM typed
