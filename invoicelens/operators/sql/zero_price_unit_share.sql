-- Share of free units among positive standard merchandise units.
SELECT z AS zero_price_units, p AS positive_units, round(z * 100.0 / nullif(p, 0), 2) AS zero_price_unit_share_pct
FROM (SELECT coalesce(sum(CASE WHEN unit_price = 0 THEN quantity ELSE 0 END), 0) AS z, coalesce(sum(quantity), 0) AS p
      FROM mf WHERE transaction_status = 'Standard Transaction' AND quantity > 0)
