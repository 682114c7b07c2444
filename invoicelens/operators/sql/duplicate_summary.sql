-- Groups of repeated staging lines.
SELECT count(*) AS duplicate_groups, coalesce(sum(n), 0) AS rows_in_duplicate_groups,
       coalesce(sum(n - 1), 0) AS excess_duplicate_rows
FROM (SELECT count(*) AS n FROM typed
      GROUP BY invoice_no, stock_code, lower(strip_accents(description)), quantity, invoice_datetime, unit_price,
               customer_id, lower(strip_accents(country))
      HAVING count(*) > 1)
