-- Counts and totals of the fact.
SELECT count(*) AS fact_rows, count(DISTINCT source_row_id) AS distinct_source_rows,
       count(DISTINCT invoice_no) AS distinct_invoices, min(invoice_datetime) AS first_invoice_at,
       max(invoice_datetime) AS last_invoice_at, sum(line_value) AS fact_source_value
FROM fact
