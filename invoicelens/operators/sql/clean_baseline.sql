-- Baseline of primary clean rows.
SELECT count(*) AS clean_rows, count(DISTINCT invoice_no) AS distinct_invoices,
       count(DISTINCT stock_code) AS distinct_stock_codes, count(DISTINCT customer_id) AS identified_customers,
       count(DISTINCT lower(strip_accents(country))) AS distinct_countries, sum(line_value) AS clean_source_value
FROM prim
