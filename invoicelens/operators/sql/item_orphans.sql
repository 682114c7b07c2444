-- Primary rows against the item dimension.
SELECT count(*) AS joined_rows, count(DISTINCT p.source_row_id) AS distinct_source_rows,
       sum(p.line_value) AS joined_source_value, count(*) FILTER (WHERE i.item_key IS NULL) AS orphan_transaction_rows
FROM prim p LEFT JOIN d_item i ON p.stock_code = i.stock_code
