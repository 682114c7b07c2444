-- Primary rows against the calendar.
SELECT count(*) AS joined_rows, count(DISTINCT p.source_row_id) AS distinct_source_rows,
       count(*) FILTER (WHERE d.date_key IS NULL) AS orphan_transaction_rows
FROM prim p LEFT JOIN d_date d ON CAST(p.invoice_datetime AS DATE) = d.full_date
