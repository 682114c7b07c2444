-- Order values and customers' shares per country.
, paid AS (
    SELECT k.country_name, CASE WHEN k.is_domestic = 1 THEN 'Domestic' ELSE 'International' END AS market_type,
           f.invoice_no, f.line_value, c.customer_id
    FROM mf f JOIN d_country k USING (country_key) JOIN d_customer c USING (customer_key)
    WHERE f.transaction_status = 'Standard Transaction' AND f.line_value > 0
),
buyers AS (
    SELECT *, sum(sales) OVER (PARTITION BY country_name, market_type) AS total,
           sum(sales) OVER (PARTITION BY country_name, market_type ORDER BY sales DESC, customer_id
                            ROWS UNBOUNDED PRECEDING) - sales AS before
    FROM (SELECT country_name, market_type, customer_id, sum(line_value) AS sales FROM paid
          WHERE customer_id IS NOT NULL GROUP BY ALL)
)
SELECT country_name, market_type, o.orders, o.median_order_value, coalesce(b.customers, 0) AS customers,
       a.unidentified_share_pct, b.largest_customer_share_pct, b.customers_for_half
FROM (SELECT country_name, market_type, count(invoice_no) AS orders, round(median(sales), 2) AS median_order_value
      FROM (SELECT country_name, market_type, invoice_no, sum(line_value) AS sales FROM paid GROUP BY ALL) GROUP BY ALL) o
JOIN (SELECT country_name, market_type,
             round(coalesce(sum(line_value) FILTER (customer_id IS NULL), 0) * 100 / sum(line_value), 2)
                 AS unidentified_share_pct
      FROM paid GROUP BY ALL) a USING (country_name, market_type)
LEFT JOIN (SELECT country_name, market_type, count(*) AS customers,
                  round(max(sales) * 100 / max(total), 2) AS largest_customer_share_pct,
                  count(*) FILTER (before * 2 < total) AS customers_for_half
           FROM buyers GROUP BY ALL) b USING (country_name, market_type)
