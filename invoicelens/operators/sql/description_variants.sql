-- Description variants of watched codes.
SELECT stock_code, min(description) AS description, count(*) AS total_rows, min(invoice_datetime) AS first_used_at,
       max(invoice_datetime) AS last_used_at
FROM prim WHERE stock_code IN (SELECT upper(trim(stock_code_raw)) FROM code_watchlist)
GROUP BY stock_code, lower(strip_accents(description))
