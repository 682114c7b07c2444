-- Staging rows failing a check, with the failing checks named.
SELECT raw_row_id, source_file, source_line, reasons FROM (
    SELECT r.raw_row_id, r.source_file, r.source_line,
           concat_ws(',',
               CASE WHEN coalesce(trim(r.invoice_no_raw), '') = '' THEN 'blank_invoice' END,
               CASE WHEN coalesce(trim(r.stock_code_raw), '') = '' THEN 'blank_code' END,
               CASE WHEN coalesce(trim(r.country_raw), '') = '' THEN 'blank_country' END,
               CASE WHEN NOT coalesce(regexp_full_match(trim(r.quantity_raw), '-?[0-9]+'), false) THEN 'bad_quantity' END,
               CASE WHEN NOT coalesce(regexp_full_match(trim(r.unit_price_raw), '-?[0-9]+([.][0-9]+)?'), false) THEN 'bad_price' END,
               CASE WHEN t.invoice_datetime IS NULL THEN 'bad_date' END) AS reasons
    FROM retail_lines r JOIN typed t ON r.raw_row_id = t.source_row_id)
WHERE reasons <> ''
