-- Blank key fields and values failing number or date checks.
SELECT count(*) FILTER (WHERE coalesce(trim(invoice_no_raw), '') = '') AS blank_invoice_numbers,
       count(*) FILTER (WHERE coalesce(trim(stock_code_raw), '') = '') AS blank_stock_codes,
       count(*) FILTER (WHERE coalesce(trim(country_raw), '') = '') AS blank_countries,
       count(*) FILTER (WHERE NOT regexp_full_match(trim(quantity_raw), '-?[0-9]+')) AS invalid_quantity_values,
       count(*) FILTER (WHERE NOT regexp_full_match(trim(unit_price_raw), '-?[0-9]+([.][0-9]+)?')) AS invalid_unit_price_values,
       count(*) FILTER (WHERE t.invoice_datetime IS NULL) AS invalid_invoice_dates
FROM retail_lines r JOIN typed t ON r.raw_row_id = t.source_row_id
