-- Value at stake in repeated staging lines.
SELECT coalesce(sum(n - 1), 0) AS excess_duplicate_rows,
       coalesce(sum((n - 1) * quantity), 0) AS potential_excess_quantity,
       coalesce(sum((n - 1) * quantity * unit_price), 0) AS potential_excess_net_value,
       coalesce(sum(CASE WHEN quantity * unit_price > 0 THEN (n - 1) * quantity * unit_price END), 0)
           AS potential_excess_positive_value,
       coalesce(sum(CASE WHEN quantity * unit_price < 0 THEN (n - 1) * quantity * unit_price END), 0)
           AS potential_excess_negative_value
FROM (SELECT quantity, unit_price, count(*) AS n FROM typed
      GROUP BY invoice_no, stock_code, lower(strip_accents(description)), quantity, invoice_datetime, unit_price,
               customer_id, lower(strip_accents(country))
      HAVING count(*) > 1)
