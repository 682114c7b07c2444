-- Primary rows against the country dimension.
SELECT count(*) AS joined_rows, count(DISTINCT p.source_row_id) AS distinct_source_rows,
       count(*) FILTER (WHERE k.country_key IS NULL) AS orphan_transaction_rows
FROM prim p LEFT JOIN d_country k ON lower(strip_accents(p.country)) = k.k
