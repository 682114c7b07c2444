-- Cancellation, negative and zero quantity and price counts over staging.
SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_cancel) AS cancellation_rows,
       count(*) FILTER (WHERE quantity < 0) AS negative_quantity_rows,
       count(*) FILTER (WHERE quantity = 0) AS zero_quantity_rows,
       count(*) FILTER (WHERE unit_price < 0) AS negative_price_rows,
       count(*) FILTER (WHERE unit_price = 0) AS zero_price_rows,
       count(*) FILTER (WHERE quantity < 0 AND is_cancel) AS negative_quantity_cancellation_rows,
       count(*) FILTER (WHERE quantity < 0 AND NOT is_cancel) AS negative_quantity_non_cancellation_rows
FROM typed
