-- Primary rows against the customer dimension (NULL matches the unidentified member).
SELECT count(*) AS joined_rows, count(DISTINCT p.source_row_id) AS distinct_source_rows,
       count(*) FILTER (WHERE c.customer_key IS NULL) AS orphan_transaction_rows
FROM prim p LEFT JOIN d_customer c ON p.customer_id IS NOT DISTINCT FROM c.customer_id
